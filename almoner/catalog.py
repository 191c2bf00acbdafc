"""The field dictionary and the column lists and types derived from it."""

import csv
from collections.abc import Iterable
from dataclasses import dataclass
from importlib.resources import files

# The e-file schemas renamed most elements in this version year, and a few more the year after.
TRANSITION_YEAR = 2013
LAYOUTS = ("old", "transitional", "new")

SQL_TYPES = {
    "str": "string",
    "year": "int",
    "int": "bigint",
    "bool": "int",
    "float": "double",
}


def get_layout(version_year: int) -> str:
    """Return the XML layout used by a schema version."""
    if version_year == TRANSITION_YEAR:
        return "transitional"
    return "old" if version_year < TRANSITION_YEAR else "new"


@dataclass(frozen=True)
class Field:
    """Definition of a value to extract from a tax return.

    Paths are element names below the root joined by "/", or None where a layout has no such
    element. ``kind`` is a key of ``SQL_TYPES``.
    """

    name: str
    kind: str
    old_path: str | None
    new_path: str | None
    transitional_path: str | None = None
    group: str = "extra"

    def __post_init__(self) -> None:
        if self.kind not in SQL_TYPES:
            raise ValueError(f"field {self.name!r} has unknown kind {self.kind!r}")

    @property
    def sql_type(self) -> str:
        return SQL_TYPES[self.kind]

    def path(self, layout: str) -> str | None:
        """Return the XML path for ``layout``, which must be one of ``LAYOUTS``."""
        return {
            "old": self.old_path,
            "transitional": self.transitional_path or self.new_path,
            "new": self.new_path,
        }[layout]


def parse_fields(lines: Iterable[str]) -> tuple[Field, ...]:
    """Parse a field dictionary in the format of ``fields.csv``."""
    rows = csv.DictReader(line for line in lines if not line.startswith("#"))
    return tuple(
        Field(**{column: value or None for column, value in row.items()})
        for row in rows
    )


FIELDS = parse_fields(
    files(__package__).joinpath("fields.csv").read_text("utf-8").splitlines()
)

# A return can list any number of officers; the highest salaries populate OFFICER_COLUMNS.
OFFICER_PAY = Field(
    "officer_pay",
    "int",
    old_path="ReturnData/IRS990/Form990PartVIISectionA/ReportableCompFromOrganization",
    new_path="ReturnData/IRS990/Form990PartVIISectionAGrp/ReportableCompFromOrgAmt",
)
OFFICER_COLUMNS = tuple(f"officer_{rank}" for rank in range(5))


def field_names_by_kind(*kinds: str) -> tuple[str, ...]:
    """Return the names of the standard fields of the given kinds, in ``FIELDS`` order."""
    return tuple(field.name for field in FIELDS if field.kind in kinds)


def field_names_by_group(*groups: str) -> tuple[str, ...]:
    """Return the names of the standard fields in the given groups, in ``FIELDS`` order."""
    return tuple(field.name for field in FIELDS if field.group in groups)


def get_value_types(fields: Iterable[Field] = FIELDS) -> dict[str, str]:
    """Map each value column of a filing to its SQL type: the fields first, then officer pay."""
    return {field.name: field.sql_type for field in fields} | dict.fromkeys(
        OFFICER_COLUMNS, "bigint"
    )


VALUE_TYPES = get_value_types()
VALUE_COLUMNS = tuple(VALUE_TYPES)
FLAG_COLUMNS = field_names_by_kind("bool")
AMOUNT_COLUMNS = field_names_by_kind("int")
PERCENTAGE_COLUMNS = field_names_by_kind("float")

# Each of these groups breaks down the column total_<group>.
COMPONENT_GROUPS = ("revenue", "expense", "assets", "liabilities")
COMPONENT_COLUMNS = field_names_by_group(*COMPONENT_GROUPS)
