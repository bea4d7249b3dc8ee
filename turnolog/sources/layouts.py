"""Export layouts: how each kind of plant export is shaped and mapped.

A layout is described by a ``LayoutSpec``: its delimiter, the number of
preamble lines before the header, the header names it must carry and how
they map to the canonical columns, the preferred date format and the rule
that derives the quantity. The three layouts plants send today are shipped as
presets; ``specs_from_table`` builds the same objects from a ``source_specs``
table so a new layout needs configuration, not code.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from turnolog.functions.cleaning import date_format_pattern

CANONICAL = ("Fecha", "Producto", "Cantidad", "Maquina", "Operador")
MASTER_COLUMNS = CANONICAL + ("Origen",)

STRIP_UNITS = "strip_units"
APPROVED_MINUS_REJECTED = "approved_minus_rejected"
APPROVED = "CANT_APROBADA"
REJECTED = "CANT_RECHAZADA"


def table_column(header_name: str) -> str:
    """Column name under which a header field is stored in a row table."""
    return re.sub(r"\s+", "_", header_name.strip()).lower()


@dataclass(frozen=True)
class LayoutSpec:
    layout: str
    delimiter: str
    preamble_lines: int
    column_map: tuple[tuple[str, str], ...]
    quantity_rule: str
    preferred_date_format: str | None = None
    extra_required: tuple[str, ...] = field(default=())

    @property
    def required(self) -> tuple[str, ...]:
        """Header names a file must carry, in the layout's own order."""
        names = [src for src, _ in self.column_map]
        if self.quantity_rule == APPROVED_MINUS_REJECTED:
            # The rejected count is read alongside the approved one, right after it.
            at = names.index(self.source_for("Cantidad")) + 1
            names[at:at] = [n for n in self.extra_required if n not in names]
        return tuple(names)

    def source_for(self, canonical: str) -> str:
        for src, canon in self.column_map:
            if canon == canonical:
                return src
        raise KeyError(f"layout {self.layout} maps nothing to {canonical}")

    def validate(self) -> None:
        """Raise ``ValueError`` when the spec cannot drive a conform job."""
        if not self.delimiter:
            raise ValueError(f"layout {self.layout}: empty delimiter")
        if self.preamble_lines < 0:
            raise ValueError(f"layout {self.layout}: negative preamble")
        canon = [c for _, c in self.column_map]
        missing = [c for c in CANONICAL if c not in canon]
        if missing:
            raise ValueError(f"layout {self.layout}: no source for {missing}")
        if len(set(canon)) != len(canon):
            raise ValueError(f"layout {self.layout}: a canonical column is mapped twice")
        if self.quantity_rule not in (STRIP_UNITS, APPROVED_MINUS_REJECTED):
            raise ValueError(f"layout {self.layout}: unknown quantity rule {self.quantity_rule!r}")
        if self.preferred_date_format:
            date_format_pattern(self.preferred_date_format)


# The three layouts plants send: January-style comma exports with the
# canonical header, semicolon exports with other header names, and legacy
# exports with a three-line preamble and approved/rejected counts.
LAYOUT_A = LayoutSpec(
    layout="A", delimiter=",", preamble_lines=0, quantity_rule=STRIP_UNITS,
    column_map=(("Fecha", "Fecha"), ("Producto", "Producto"), ("Cantidad", "Cantidad"),
                ("Maquina", "Maquina"), ("Operador", "Operador")),
)
LAYOUT_B = LayoutSpec(
    layout="B", delimiter=";", preamble_lines=0, quantity_rule=STRIP_UNITS,
    preferred_date_format="%d/%m/%Y",
    column_map=(("Dia de Produccion", "Fecha"), ("Item", "Producto"), ("Qty", "Cantidad"),
                ("Machine_ID", "Maquina"), ("Responsable", "Operador")),
)
LAYOUT_C = LayoutSpec(
    layout="C", delimiter=",", preamble_lines=3, quantity_rule=APPROVED_MINUS_REJECTED,
    column_map=(("FECHA", "Fecha"), ("PRODUCTO", "Producto"), (APPROVED, "Cantidad"),
                ("MAQUINA", "Maquina"), ("OPERADOR", "Operador")),
    extra_required=(REJECTED,),
)
PRESETS = {s.layout: s for s in (LAYOUT_A, LAYOUT_B, LAYOUT_C)}


def specs_from_table(source_specs: DataFrame) -> dict[str, LayoutSpec]:
    """Build and validate one ``LayoutSpec`` per row of a ``source_specs`` table.

    The table holds one row per layout, so collecting it is bounded by the
    number of layouts, not by the data.
    """
    specs = {}
    for row in source_specs.collect():
        rule = row["quantity_rule"]
        spec = LayoutSpec(
            layout=row["layout"],
            delimiter=row["delimiter"],
            preamble_lines=int(row["preamble_lines"]),
            column_map=tuple((m["source_name"], m["canonical_name"]) for m in row["column_map"]),
            quantity_rule=rule,
            preferred_date_format=row["preferred_date_format"],
            extra_required=(REJECTED,) if rule == APPROVED_MINUS_REJECTED else (),
        )
        spec.validate()
        if spec.layout in specs:
            raise ValueError(f"layout {spec.layout} has two specs")
        specs[spec.layout] = spec
    return specs
