"""Field extraction from feed records (parsed JSON objects held as VARIANT).

The record schema belongs to the providers: Id, NumeroProcesso (case number), Pasta (folder),
Tipo (document kind), Orgao (court), Data (document date), Descricao (title), Texto (body),
and for distributions Partes (parties) and ValorCausa (claim value).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedrelay.functions import json as J

# Date forms providers send in Data.
_ISO = r"^([0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2})\z"
_ISO_OFFSET = r"^([0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2})(Z|[+-][0-9]{2}:?[0-9]{2})\z"
_DAY_FIRST = r"^([0-9]{2})/([0-9]{2})/([0-9]{4})\z"

# Case number layout NNNNNNN-DD.AAAA.J.TR.OOOO, 20 digits in all.
CASE_NUMBER_PATTERN = r"^[0-9]{7}-[0-9]{2}\.[0-9]{4}\.[0-9]\.[0-9]{2}\.[0-9]{4}\z"


def string_field(item_v: Column, key: str) -> Column:
    return J.as_string(J.field(item_v, key))


def integer_field(item_v: Column, key: str) -> Column:
    return J.as_integer(J.field(item_v, key))


def _wall_clock(y, mo, d, h, mi, sec) -> Column:
    """timestamp_ntz from text fields; null for impossible values (no zone is involved)."""
    parts = [x.cast("int") for x in (y, mo, d, h, mi, sec)]
    return F.when(parts[5] < 60, F.try_make_timestamp_ntz(*parts))


def document_date(raw: Column) -> tuple[Column, Column]:
    """Parse a Data string. Returns (form, timestamp_ntz).

    form: iso (yyyy-MM-ddTHH:mm:ss), iso_offset (the same with a zone offset, which is ignored),
    day_first (dd/MM/yyyy, at 00:00:00), missing (null) or invalid (anything else, including
    impossible dates). The wall-clock fields are used as written, whatever the session zone.
    """
    def g(pattern, n):
        return F.regexp_extract(raw, pattern, n)

    is_iso = raw.rlike(_ISO)
    is_offset = raw.rlike(_ISO_OFFSET)
    is_day = raw.rlike(_DAY_FIRST)
    iso_like = F.when(is_iso | is_offset, F.substring(raw, 1, 19))
    ts_iso = _wall_clock(F.substring(iso_like, 1, 4), F.substring(iso_like, 6, 2), F.substring(iso_like, 9, 2),
                         F.substring(iso_like, 12, 2), F.substring(iso_like, 15, 2), F.substring(iso_like, 18, 2))
    zero = F.lit("0")
    ts_day = F.when(is_day, _wall_clock(g(_DAY_FIRST, 3), g(_DAY_FIRST, 2), g(_DAY_FIRST, 1), zero, zero, zero))
    ts = F.coalesce(ts_iso, ts_day)
    form = (
        F.when(raw.isNull(), "missing")
        .when(ts.isNull(), "invalid")
        .when(is_iso, "iso")
        .when(is_offset, "iso_offset")
        .otherwise("day_first")
    )
    return form, ts


def case_digits(raw: Column) -> Column:
    """Case number with every non-digit removed (null stays null)."""
    return F.regexp_replace(raw, r"[^0-9]", "")


def case_key(raw: Column) -> Column:
    """Index key of a case: its digits, null when the number is missing or has no digit."""
    digits = case_digits(raw)
    return F.when(digits != "", digits)


def format_case_number(digits: Column) -> Column:
    """Lay 20 digits out as NNNNNNN-DD.AAAA.J.TR.OOOO; null for any other length."""
    return F.when(
        F.length(digits) == 20,
        F.concat(F.substring(digits, 1, 7), F.lit("-"), F.substring(digits, 8, 2), F.lit("."),
                 F.substring(digits, 10, 4), F.lit("."), F.substring(digits, 14, 1), F.lit("."),
                 F.substring(digits, 15, 2), F.lit("."), F.substring(digits, 17, 4)))


def case_number_kind(raw: Column) -> Column:
    """missing, blank, formatted, padded (formatted after trimming), digits_only (20 digits) or other."""
    return (
        F.when(raw.isNull(), "missing")
        .when(J.trim_ws(raw) == "", "blank")
        .when(raw.rlike(CASE_NUMBER_PATTERN), "formatted")
        .when(J.trim_ws(raw).rlike(CASE_NUMBER_PATTERN), "padded")
        .when(raw.rlike(r"^[0-9]{20}\z"), "digits_only")
        .otherwise("other")
    )


def fold_text(text: Column) -> Column:
    """Lower case without accents (Unicode NFKD, combining marks dropped)."""
    from feedrelay.functions.text import fold
    return fold(text)
