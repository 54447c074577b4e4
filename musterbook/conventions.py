"""Source system constants, and the keys and columns shared by all jobs."""

# A time-clock occurrence is unexcused if its text contains this word (case-sensitive).
UNEXCUSED_MARK = "INJUSTIFICADA"

# Ledger entry types for unexcused absences, measured in days and minutes respectively.
FULL_DAY_POSTING = "8 - FALTA INJUSTIFICADA"
PART_DAY_POSTING = "34 - FALTA INJUSTIFICADA PROPORCIONAL"

# Workplaces of this type belong to a municipality and are excluded from the audit.
MUNICIPAL_WORKPLACE = "PREFEITURA MUNICIPAL"

# Fallback region for offices that match no keyword.
CENTRAL_REGION = "ORGAO CENTRAL"

# Keywords that map offices to regions, highest priority first. Used when no rule table is
# provided.
DEFAULT_REGION_KEYWORDS = (
    ("DRE PRIMAVERA DO LESTE", ("PRIMAVERA DO LESTE",)),
    ("DRE METROPOLITANA", ("CUIABA", "CUIABÁ", "VARZEA GRANDE")),
    ("DRE ALTA FLORESTA", ("ALTA FLORESTA",)),
    ("DRE CONFRESA", ("CONFRESA",)),
    ("DRE CACERES", ("CACERES", "CÁCERES")),
    ("DRE PONTES E LACERDA", ("PONTES E LACERDA", "DREPLC")),
    ("DRE TANGARA DA SERRA", ("TANGARÁ DA SERRA", "TANGARA DA SERRA")),
    ("DRE RONDONOPOLIS", ("RONDONOPOLIS", "RONDONÓPOLIS")),
    (
        "DRE BARRA DO GARCAS",
        ("QUERENCIA", "BARRA DO GARÇAS", "DREBG", "BARRA DO GARCAS"),
    ),
    ("DRE DIAMANTINO", ("DREDIAM", "DIAMANTINO")),
    ("DRE JUINA", ("JUINA", "DREJUI")),
    ("DRE MATUPA", ("MATUPÁ", "MATUPA")),
    ("DRE SINOP", ("SINOP", "DRESNP")),
)

# Sentinel employee ids for unparseable values and staff awaiting registration. Neither
# identifies a single person.
UNREADABLE_ID = 0
UNREGISTERED_ID = 999999
IS_IDENTIFIED_EMPLOYEE = f"employee_id NOT IN ({UNREADABLE_ID}, {UNREGISTERED_ID})"

# Section names are also used as sheet names, which spreadsheets limit to this length.
SECTION_NAME_LENGTH = 31

CONTRACT_KEY = ["employee_id", "contract_id"]
CONTRACT_DAY_KEY = [*CONTRACT_KEY, "absence_date"]

ABSENCE_COLUMNS = [
    "employee_name",
    *CONTRACT_KEY,
    "occurrence",
    "absence_date",
    "missing_balance",
]
FINDING_COLUMNS = [
    "section",
    "kind",
    "region",
    "municipality",
    "unit",
    *ABSENCE_COLUMNS,
]
REPORT_COLUMNS = [*FINDING_COLUMNS, "leave_type"]

# Report column headers used by the regional offices, by sheet type.
LEAVE_HEADER = "Licença"
_SCHOOL_HEADERS = {
    "region": "DRE",
    "municipality": "Municipio",
    "unit": "UNIDADE ESCOLAR",
    "employee_name": "NOME",
    "employee_id": "MATRICULA",
    "contract_id": "VINCULO",
    "occurrence": "MF",
    "absence_date": "DataFrequencia",
    "missing_balance": "SALDOFALTANTE",
    "leave_type": LEAVE_HEADER,
}
LOCAL_HEADERS = {
    "school": _SCHOOL_HEADERS,
    "admin": {**_SCHOOL_HEADERS, "unit": "SETOR"},
}

# Annotated sheets use uppercase headers, except for the added leave column.
ANNOTATED_HEADERS = {
    kind: {col: header.upper() for col, header in headers.items()}
    | {"leave_type": LEAVE_HEADER}
    for kind, headers in LOCAL_HEADERS.items()
}
