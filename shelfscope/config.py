"""Periods, defaults and business constants shared by the operators."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime, timedelta

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND


@dataclass(frozen=True)
class Period:
    """Half-open time range ``[start, end)`` of naive UTC timestamps."""

    start: datetime
    end: datetime

    def __post_init__(self) -> None:
        if self.start is None or self.end is None or not self.start < self.end:
            raise ValueError(f"period needs start < end, got [{self.start}, {self.end})")

    @property
    def micros(self) -> int:
        delta = self.end - self.start
        return (delta.days * 86_400 + delta.seconds) * MICROS_PER_SECOND + delta.microseconds

    @classmethod
    def of(cls, start: datetime | date | str, end: datetime | date | str) -> "Period":
        return cls(as_datetime(start), as_datetime(end))


@dataclass(frozen=True)
class Bounds:
    """A time range whose bounds can be left out; a missing bound filters nothing."""

    start: datetime | None
    end: datetime | None

    @classmethod
    def of(cls, start: datetime | date | str | None, end: datetime | date | str | None) -> "Bounds | Period":
        if start is not None and end is not None:
            return Period.of(start, end)
        return cls(*[None if x is None else as_datetime(x) for x in (start, end)])


def as_datetime(value: datetime | date | str) -> datetime:
    if isinstance(value, datetime):
        return value
    if isinstance(value, date):
        return datetime(value.year, value.month, value.day)
    return datetime.fromisoformat(value)


def as_date(value: date | str) -> date:
    if isinstance(value, datetime):
        return value.date()
    if isinstance(value, date):
        return value
    return date.fromisoformat(value)


# Default reporting week and the data span the trend reports cover.
DEFAULT_PERIOD = Period(datetime(2024, 4, 15), datetime(2024, 4, 22))
DEFAULT_AS_OF = date(2024, 4, 22)
FIRST_WEEK = date(2024, 3, 4)
WEEKS_IN_DATA = 8
LAST_DAY = date(2024, 4, 28)

# The weekly procurement period ends this long before the as-of midnight (a UTC+3 day).
PROCUREMENT_DAY_OFFSET = timedelta(hours=3)

# Length of one sale snapshot slot.
SNAPSHOT_SLOT_SECONDS = 900

# Order lifecycle: statuses, and the legal (action, from status) -> to status moves.
ORDER_STATUSES = ("DRAFT", "RESERVED", "CONFIRMED", "PAID", "IN_PROGRESS", "CANCELED", "DELETED")
TRANSITIONS = (
    ("reserve", "DRAFT", "RESERVED"),
    ("release", "RESERVED", "DRAFT"),
    ("confirm", "DRAFT", "CONFIRMED"),
    ("confirm", "RESERVED", "CONFIRMED"),
    ("pay", "CONFIRMED", "PAID"),
    ("cancel", "CONFIRMED", "CANCELED"),
    ("cancel", "PAID", "CANCELED"),
    ("cancel", "IN_PROGRESS", "CANCELED"),
    ("delete", "DRAFT", "DELETED"),
    ("delete", "RESERVED", "DELETED"),
)
LIFECYCLE_ACTIONS = ("reserve", "release", "confirm", "pay", "cancel", "delete")
ITEM_ACTION = "upsert_item"
HOLDING_STATUSES = ("CONFIRMED", "IN_PROGRESS", "PAID")
EDITABLE_STATUSES = ("DRAFT", "RESERVED")
BLOCKING_DELIVERY_STATUSES = ("FACT", "SHIPPED")
RESERVATION_HOURS = 1

# Stock batch forms.
BATCH_STATUSES = ("NEW", "ACCEPTED", "IN_STOCK", "WRITTEN_OFF")
GTD_PATTERN = r"^[0-9]{8}/[0-9]{6}/[0-9]{7}$"

# Quotes: printed currency suffix, heading words, default link and zone.
CURRENCY_SUFFIX = " руб."
QUOTE_HEADING = "Заказ №"
QUOTE_HEADING_DATE = " от "
QUOTE_BUYER = "Покупатель: "
QUOTE_BASE_URL = "https://orders.example.test"
QUOTE_LINK_PATH = "/dashboard/orders/{}/creation"
QUOTE_TZ = "+03:00"
# Page layout: 30 lines on the first page from sheet row 14, then 42 per page of 44 rows.
FIRST_PAGE_LINES = 30
FIRST_PAGE_OFFSET = 13
PAGE_ROWS = 44
LINES_PER_PAGE = 42
PAGE_TOP_MARGIN = 2
PAGE_FOOTER_ROWS = 6
