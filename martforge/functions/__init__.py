"""Column expressions used by the dimension and fact builders (all JVM-native)."""

from martforge.functions.calendar import calendar_columns, iso_weekday, semester
from martforge.functions.contact import DEFAULT_EMAIL_LABEL, email_address
from martforge.functions.filler import filler_number
from martforge.functions.stamps import load_stamp

__all__ = [
    "DEFAULT_EMAIL_LABEL",
    "calendar_columns",
    "email_address",
    "filler_number",
    "iso_weekday",
    "load_stamp",
    "semester",
]
