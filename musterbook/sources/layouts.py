"""Required columns for each input, named as in the source systems."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field


@dataclass(frozen=True)
class Layout:
    """An input's expected headers, their normalization rules, and whether row order matters."""

    name: str
    headers: tuple[str, ...]
    ordered: bool = False
    underscores: bool = False
    aliases: Mapping[str, str] = field(default_factory=dict)

    @property
    def columns(self) -> list[str]:
        """The headers as lowercase column names."""
        return [header.lower() for header in self.headers]

    @property
    def required(self) -> list[str]:
        """The required columns of the loaded table; ``line_no`` preserves source order."""
        return ["line_no", *self.columns] if self.ordered else self.columns


# Ingestion metadata: a row's source and load time. Needed by jobs that track arrivals, but not by
# the audit.
ARRIVAL_COLUMNS = ("export_name", "file_id", "row_no", "loaded_at")

ATTENDANCE = Layout(
    "attendance",
    (
        "SETOR",
        "NOME",
        "MATRICULA",
        "VINCULO",
        "MF",
        "DataFrequencia",
        "HORAEXECUTADA",
        "SALDOFALTANTE",
    ),
    underscores=True,
    aliases={"SALDO_FALTANTE": "SALDOFALTANTE"},
)
LEDGER = Layout(
    "ledger", ("frequencia", "numfunc", "numvinc", "dtini", "quantidade"), ordered=True
)
LEAVES = Layout(
    "leaves", ("Func", "Vinc", "Tipo", "DataInicial", "DataFinal"), ordered=True
)
PLACEMENT = Layout(
    "placement",
    ("TpLotacao", "DRE", "Municipio", "Lotacao", "CodLotacao_Seap", "Cod_Lotacao"),
    ordered=True,
)
REGION_RULES = Layout("region_rules", ("rule_no", "keyword", "dre"))
AUDIT_REQUESTS = Layout("audit_requests", ("request_id", "data_inicial", "data_final"))

LAYOUTS = {
    layout.name: layout
    for layout in (ATTENDANCE, LEDGER, LEAVES, PLACEMENT, REGION_RULES, AUDIT_REQUESTS)
}
