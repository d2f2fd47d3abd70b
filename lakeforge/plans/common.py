"""Shared pieces of the query plans: column lists of the published views and
a helper for projecting."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeforge import presets
from lakeforge.sources.scratch import materialize, scratch_dir

# Registration columns carried by row-level reports, in file order: everything
# except booklet codes, three answer sheets, the answer keys and the fifteen
# asset questions (reported by the assets table instead).
REPORT_COLUMNS = [
    "NU_INSCRICAO", "NU_ANO", "TP_FAIXA_ETARIA", "TP_SEXO", "TP_ESTADO_CIVIL", "TP_COR_RACA",
    "TP_NACIONALIDADE", "TP_ST_CONCLUSAO", "TP_ANO_CONCLUIU", "TP_ESCOLA", "TP_ENSINO",
    "IN_TREINEIRO", "CO_MUNICIPIO_ESC", "NO_MUNICIPIO_ESC", "SG_UF_ESC",
    "TP_DEPENDENCIA_ADM_ESC", "TP_LOCALIZACAO_ESC", "TP_PRESENCA_CN", "TP_PRESENCA_CH",
    "TP_PRESENCA_LC", "TP_PRESENCA_MT", "NU_NOTA_CN", "NU_NOTA_CH", "NU_NOTA_LC", "NU_NOTA_MT",
    "TX_RESPOSTAS_LC", "TP_LINGUA", "TP_STATUS_REDACAO", "NU_NOTA_COMP1", "NU_NOTA_COMP2",
    "NU_NOTA_COMP3", "NU_NOTA_COMP4", "NU_NOTA_COMP5", "NU_NOTA_REDACAO",
    "Q001", "Q002", "Q003", "Q004", "Q005", "Q006", "Q007", "Q008", "Q009", "Q025",
]

DERIVED_COLUMNS = [presets.STATE_PART_COLUMN, presets.INCOME_COLUMN] + \
    [a + presets.FLAG_SUFFIX for a in presets.SCORED_ASSETS] + [presets.INDEX_COLUMN]

# Columns of the cleaned registrations view, in output order.
SILVER_COLUMNS = [c for c in REPORT_COLUMNS if c not in presets.DROPPED_COLUMNS] + DERIVED_COLUMNS

FACT_COLUMNS = presets.COLUMN_GROUPS["fato_principal"]
ASSET_TABLE_COLUMNS = presets.COLUMN_GROUPS["itens_patrimonio"]

# Score columns in table order.
SCORE_COLUMNS = ["NU_NOTA_CN", "NU_NOTA_CH", "NU_NOTA_LC", "NU_NOTA_MT",
                 "NU_NOTA_COMP1", "NU_NOTA_COMP2", "NU_NOTA_COMP3", "NU_NOTA_COMP4",
                 "NU_NOTA_COMP5", "NU_NOTA_REDACAO"]


def project(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Select ``cols`` in order (names quoted, so any spelling is safe)."""
    return df.select(*[F.col(f"`{c}`") for c in cols])
