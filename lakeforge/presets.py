"""Shipped configuration of the exam-registration pipeline, as plain data.

Column names and labels are kept in Portuguese because they are the published
output. Everything here is a parameter of the operators; callers may pass their
own codebook, asset list or column groups instead.
"""

from __future__ import annotations

# Label given to null and unknown codes when decoding.
DEFAULT_LABEL = "Não informado"

# Preset codebook: column -> {code: label}. Integer keys match numeric codes by
# value; string keys match text exactly (case-sensitive, no trimming).
CODEBOOK: dict[str, dict[object, str]] = {
    "TP_SEXO": {"M": "Masculino", "F": "Feminino"},
    "TP_FAIXA_ETARIA": {
        1: "Menor de 17 anos", 2: "17 anos", 3: "18 anos", 4: "19 anos", 5: "20 anos",
        6: "21 anos", 7: "22 anos", 8: "23 anos", 9: "24 anos", 10: "25 anos",
        11: "26-30 anos", 12: "31-35 anos", 13: "36-40 anos", 14: "41-45 anos",
        15: "46-50 anos", 16: "51-55 anos", 17: "56-60 anos", 18: "61-65 anos",
        19: "66-70 anos", 20: "Maior de 70 anos",
    },
    "TP_COR_RACA": {
        1: "Não declarado", 2: "Branca", 3: "Preta", 4: "Parda", 5: "Amarela", 6: "Indígena",
    },
    "TP_NACIONALIDADE": {
        1: "Brasileiro(a)", 2: "Brasileiro(a) Naturalizado(a)", 3: "Estrangeiro(a)",
        4: "Brasileiro(a) Nato(a) no exterior",
    },
    "TP_ESTADO_CIVIL": {
        1: "Solteiro(a)", 2: "Casado(a)/União Estável", 3: "Divorciado(a)/Separado(a)",
        4: "Viúvo(a)",
    },
    "TP_ST_CONCLUSAO": {
        1: "Concluído", 2: "Concluirá em 2023", 3: "Concluirá após 2023", 4: "Não cursando",
    },
    "TP_ANO_CONCLUIU": {
        0: "Não informado", 1: "2022", 2: "2021", 3: "2020", 4: "2019", 5: "2018",
        6: "2017", 7: "2016", 8: "2015", 9: "2014", 10: "2013", 11: "2012", 12: "2011",
        13: "2010", 14: "2009", 15: "2008", 16: "2007", 17: "Antes de 2007",
    },
    "TP_ESCOLA": {1: "Não informado", 2: "Pública", 3: "Privada"},
    "TP_ENSINO": {1: "Ensino Regular", 2: "Educação Especial"},
    "IN_TREINEIRO": {0: "Não", 1: "Sim"},
    "TP_DEPENDENCIA_ADM_ESC": {1: "Federal", 2: "Estadual", 3: "Municipal", 4: "Privada"},
    "TP_LOCALIZACAO_ESC": {1: "Urbana", 2: "Rural"},
    "TP_PRESENCA_CN": {0: "Faltou", 1: "Presente", 2: "Eliminado"},
    "TP_PRESENCA_CH": {0: "Faltou", 1: "Presente", 2: "Eliminado"},
    "TP_PRESENCA_LC": {0: "Faltou", 1: "Presente", 2: "Eliminado"},
    "TP_PRESENCA_MT": {0: "Faltou", 1: "Presente", 2: "Eliminado"},
    "TP_LINGUA": {0: "Inglês", 1: "Espanhol"},
    "TP_STATUS_REDACAO": {
        1: "Sem problemas", 2: "Anulada", 3: "Cópia texto motivador", 4: "Em branco",
        6: "Fuga ao tema", 7: "Não atendimento ao tipo", 8: "Texto insuficiente",
        9: "Parte desconectada",
    },
    "Q001": {
        "A": "Nunca estudou", "B": "Fundamental incompleto", "C": "Fundamental completo",
        "D": "Médio incompleto", "E": "Médio completo", "F": "Superior incompleto",
        "G": "Superior completo", "H": "Não sei",
    },
    "Q002": {
        "A": "Nunca estudou", "B": "Fundamental incompleto", "C": "Fundamental completo",
        "D": "Médio incompleto", "E": "Médio completo", "F": "Superior incompleto",
        "G": "Superior completo", "H": "Não sei",
    },
    "Q006": {
        "A": "Nenhuma renda", "B": "Até R$ 1.320,00", "C": "R$ 1.320,01 - 1.980,00",
        "D": "R$ 1.980,01 - 2.640,00", "E": "R$ 2.640,01 - 3.300,00",
        "F": "R$ 3.300,01 - 3.960,00", "G": "R$ 3.960,01 - 5.280,00",
        "H": "R$ 5.280,01 - 6.600,00", "I": "R$ 6.600,01 - 7.920,00",
        "J": "R$ 7.920,01 - 9.240,00", "K": "R$ 9.240,01 - 10.560,00",
        "L": "R$ 10.560,01 - 11.880,00", "M": "R$ 11.880,01 - 13.200,00",
        "N": "R$ 13.200,01 - 15.840,00", "O": "R$ 15.840,01 - 19.800,00",
        "P": "R$ 19.800,01 - 26.400,00", "Q": "Acima de R$ 26.400,00",
    },
    "Q025": {"A": "Não", "B": "Sim"},
}

# Representative household income in reais for each income band letter of Q006
# (band midpoints for B to P).
INCOME_BY_BAND: dict[str, int] = {
    "A": 0, "B": 660, "C": 1650, "D": 2310, "E": 2970, "F": 3630, "G": 4620,
    "H": 5940, "I": 7260, "J": 8580, "K": 9900, "L": 11220, "M": 12540,
    "N": 14520, "O": 17820, "P": 23100, "Q": 33000,
}

INCOME_BAND_COLUMN = "Q006"
INCOME_COLUMN = "RENDA_FAMILIAR"
INDEX_COLUMN = "CAPITAL_ECONOMICO"

# The nine household assets that count towards the economic-capital index, and
# the answers that mean "owns at least one".
SCORED_ASSETS = ["Q010", "Q011", "Q012", "Q013", "Q016", "Q019", "Q021", "Q022", "Q024"]
OWNED_ANSWERS = ["B", "C", "D", "E"]
FLAG_SUFFIX = "_SCORE"

# All fifteen household-asset questions, Q010 to Q024.
ASSET_QUESTIONS = [f"Q{n:03d}" for n in range(10, 25)]
QUESTIONNAIRE = [f"Q{n:03d}" for n in range(1, 26)]

# Answer sheets and answer keys, removed before cleaning.
DROPPED_COLUMNS = [
    "TX_RESPOSTAS_CN", "TX_RESPOSTAS_CH", "TX_RESPOSTAS_LC", "TX_RESPOSTAS_MT",
    "TX_GABARITO_CN", "TX_GABARITO_CH", "TX_GABARITO_LC", "TX_GABARITO_MT",
]

# Placeholder cells that mean "no answer" in text columns.
SENTINELS = ["*", "."]

SCORE_PREFIX = "NU_NOTA_"
SCORE_RANGE = (0.0, 1000.0)
SUBJECTS = ["CN", "CH", "LC", "MT"]

# Composite school place code: 2-digit state then municipality digits.
PLACE_CODE_COLUMN = "CO_MUNICIPIO_ESC"
STATE_PART_COLUMN = "CO_UF_ESC"
PLACE_CODE_WIDTH = 7

# Vertical split of the cleaned table into the two silver outputs.
COLUMN_GROUPS: dict[str, list[str]] = {
    "fato_principal": [
        "NU_INSCRICAO", "NU_ANO",
        "TP_FAIXA_ETARIA", "TP_SEXO", "TP_COR_RACA", "TP_NACIONALIDADE", "TP_ESTADO_CIVIL",
        "TP_ST_CONCLUSAO", "TP_ANO_CONCLUIU", "TP_ESCOLA", "TP_DEPENDENCIA_ADM_ESC",
        "TP_LOCALIZACAO_ESC", "TP_ENSINO", "IN_TREINEIRO",
        "Q001", "Q002", "Q003", "Q004", "Q005", "Q006", "Q007", "Q008", "Q009", "Q025",
        "TP_PRESENCA_CN", "TP_PRESENCA_CH", "TP_PRESENCA_LC", "TP_PRESENCA_MT",
        "NU_NOTA_CN", "NU_NOTA_CH", "NU_NOTA_LC", "NU_NOTA_MT", "NU_NOTA_REDACAO",
        "TP_LINGUA", "TP_STATUS_REDACAO",
        "NU_NOTA_COMP1", "NU_NOTA_COMP2", "NU_NOTA_COMP3", "NU_NOTA_COMP4", "NU_NOTA_COMP5",
        "CAPITAL_ECONOMICO",
    ],
    "itens_patrimonio": ["NU_INSCRICAO"] + ASSET_QUESTIONS,
}

# Raw-export settings: ';'-separated Latin-1 text with a header line.
CSV_SEPARATOR = ";"
CSV_ENCODING = "ISO-8859-1"
ROWS_PER_CHUNK = 50_000
HEAD_ROWS = 10_000

# Cells read as missing in raw exports: the empty field plus the usual
# missing-value spellings of spreadsheet and dataframe tools.
MISSING_TOKENS = [
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND",
    "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
]

# Bronze chunk naming used by the lake.
CHUNK_PREFIX = "MICRODADOS_2023_chunk_"
