"""Schemas of the sales and store tables, with each column's header in the source CSV files."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from tillcast.functions.text import STRICT_DATE_FORMATS
from tillcast.functions.values import quote_identifier


class Field(NamedTuple):
    header: str
    name: str
    type: str


@dataclass(frozen=True)
class Layout:
    """A table's fields and accepted date formats.

    Lines missing a value for any `required` column are rejected. If `telltale` is set, a file whose first line lacks
    that header is treated as headerless, and all its lines are rejected.
    """

    fields: tuple[Field, ...]
    required: tuple[str, ...] = ()
    dates: Sequence[str] = STRICT_DATE_FORMATS
    telltale: str | None = None

    @property
    def names(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def headers(self) -> list[str]:
        return [field.header for field in self.fields]

    @property
    def schema(self) -> str:
        return ", ".join(
            f"{quote_identifier(field.name)} {field.type}" for field in self.fields
        )


DAYS_LAYOUT = Layout(
    (
        Field("Store", "store_id", "bigint"),
        Field("Date", "sale_date", "date"),
        Field("DayOfWeek", "day_of_week", "bigint"),
        Field("Sales", "sales_amount", "double"),
        Field("Customers", "customers", "bigint"),
        Field("Open", "is_open", "int"),
        Field("Promo", "promo", "int"),
        Field("StateHoliday", "state_holiday", "string"),
        Field("SchoolHoliday", "school_holiday", "int"),
    )
)

STORES_LAYOUT = Layout(
    (
        Field("Store", "store_id", "bigint"),
        Field("StoreType", "store_type", "string"),
        Field("Assortment", "assortment", "string"),
        Field("CompetitionDistance", "competition_distance", "bigint"),
        Field("CompetitionOpenSinceMonth", "competition_open_since_month", "bigint"),
        Field("CompetitionOpenSinceYear", "competition_open_since_year", "bigint"),
        Field("Promo2", "promo2", "int"),
        Field("Promo2SinceWeek", "promo2_since_week", "bigint"),
        Field("Promo2SinceYear", "promo2_since_year", "bigint"),
        Field("PromoInterval", "promo_interval", "string"),
    ),
    required=("store_id",),
)

ENRICHED_STORES_LAYOUT = Layout(
    (*STORES_LAYOUT.fields, Field("CustomerPerDay", "customer_per_day", "bigint")),
    required=STORES_LAYOUT.required,
)

# Headers of an unnamed index column: in the raw file, as read by Spark, and after a round trip through pandas.
INDEX_HEADERS = ("", "_c0", "Unnamed: 0")

STORE_DAY_KEY = ("store_id", "sale_date")
LABEL_COLUMN = "sales_amount"
