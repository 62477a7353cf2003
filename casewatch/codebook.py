"""Notification form fields, code-to-label mappings and the case table schema."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit

from casewatch.functions.columns import lookup
from casewatch.functions.parsing import digit_code, present


@dataclass(frozen=True)
class CodedField:
    """A categorical raw field with its labels and a default code for missing values."""

    raw_name: str
    labels: Mapping[str | int, str]
    default: str | int

    def code(self) -> Column:
        """Parse the raw code or use the default. Numeric codes match by value, letters exactly."""
        parse = digit_code if isinstance(self.default, int) else present
        return coalesce(parse(self.raw_name), lit(self.default))

    def label(self, code: Column) -> Column:
        """Return the label for a code, or null if the code is unknown."""
        return lookup(code, self.labels)


# The form's code-to-label mappings. Labels are data values, so they stay in Portuguese.
SEXES = {"M": "Masculino", "F": "Feminino", "I": "Ignorado"}
OUTCOMES = {1: "Cura", 2: "Óbito", 3: "Óbito por outras causas", 9: "Ignorado"}
CLASSIFICATIONS = {
    1: "SRAG por Influenza",
    2: "SRAG por outro vírus respiratório",
    3: "SRAG por outro agente etiológico",
    4: "SRAG não especificado",
    5: "SRAG por COVID-19",
}
YES_NO = {1: "Sim", 2: "Não", 9: "Ignorado"}

MALE, FEMALE = SEXES["M"], SEXES["F"]
RECOVERY = OUTCOMES[1]
DEATH = OUTCOMES[2]
OTHER_DEATH = OUTCOMES[3]
INFLUENZA = CLASSIFICATIONS[1]
COVID = CLASSIFICATIONS[5]
OTHER_CAUSES = CLASSIFICATIONS[2], CLASSIFICATIONS[3]
YES, NO = YES_NO[1], YES_NO[2]

# The coded columns of the case table.
CODED_FIELDS = {
    "sex": CodedField("cs_sexo", SEXES, default="I"),
    "outcome": CodedField("evolucao", OUTCOMES, default=9),
    "classification": CodedField("classi_fin", CLASSIFICATIONS, default=4),
    "icu": CodedField("uti", YES_NO, default=9),
    "covid_vaccinated": CodedField("vacina_cov", YES_NO, default=9),
    "flu_vaccinated": CodedField("vacina", YES_NO, default=9),
}
# Coded fields used by some analyses but not stored in the case table.
OTHER_CODED_FIELDS = {
    "hospitalised": CodedField("hospital", YES_NO, default=9),
    "hospital_acquired": CodedField("nosocomial", YES_NO, default=9),
}

# Raw fields required to build a case. Their names are upper case in extract headers.
REQUIRED_FIELDS = (
    "nu_notific",
    "dt_notific",
    *(field.raw_name for field in CODED_FIELDS.values()),
    "sg_uf",
)
REQUIRED_HEADER = tuple(name.upper() for name in REQUIRED_FIELDS)

# The yes/no fields for symptoms and risk factors, in the order of the form.
SIGNS = (
    "febre",
    "tosse",
    "garganta",
    "dispneia",
    "saturacao",
    "diarreia",
    "perd_olft",
    "cardiopati",
    "diabetes",
    "obesidade",
    "asma",
)

# Lineage columns, and the two sort orders used to deduplicate rows with the same key.
ORIGIN_COLUMNS = ("source_file", "source_row", "published_at")
FILE_ORDER = ("source_file", "source_row")
PUBLICATION_ORDER = ("published_at", *FILE_ORDER)

CASE_VALUE_COLUMNS = ("notified_on", *CODED_FIELDS, "state")
CASE_COLUMNS = ("case_id", *CASE_VALUE_COLUMNS)
VALUES_SCHEMA = ", ".join(
    ["notified_on date", *(f"{name} string" for name in CASE_VALUE_COLUMNS[1:])]
)
CASE_SCHEMA = f"case_id bigint, {VALUES_SCHEMA}"
ORIGIN_SCHEMA = "source_file string, source_row bigint, published_at timestamp_ntz"


def died() -> Column:
    """Return whether a decoded case died of the illness, excluding deaths from other causes."""
    return col("outcome") == DEATH


def is_closed() -> Column:
    """Return whether a decoded case has a known outcome."""
    return col("outcome").isin(RECOVERY, DEATH, OTHER_DEATH)


def is_yes(column_name: str) -> Column:
    """Return whether a decoded yes/no column equals ``YES``."""
    return col(column_name) == YES
