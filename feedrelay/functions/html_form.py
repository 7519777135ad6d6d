"""Form state of stored HTML login pages.

Pages are real-world HTML (upper-case tags, unquoted values, entities, inputs inside comments or
scripts), which Spark's XML functions reject. Each Arrow batch of pages is read with the
standard library's HTML tokenizer, which lower-cases tag and attribute names, decodes entities
and treats comments and script text as non-markup.
"""

from __future__ import annotations

from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The hidden inputs an ASP.NET login form posts back.
FORM_STATE_IDS = ("__VIEWSTATE", "__VIEWSTATEGENERATOR", "__EVENTVALIDATION")
FORM_STATE_COLUMNS = ("viewstate", "viewstate_generator", "event_validation")


class _FirstInputs(HTMLParser):
    """Records the value of the first <input> carrying each wanted id."""

    def __init__(self, ids: tuple[str, ...]):
        super().__init__(convert_charrefs=True)
        self.wanted = set(ids)
        self.values: dict[str, str] = {}

    def handle_starttag(self, tag, attrs):
        if tag != "input":
            return
        attributes: dict[str, str] = {}
        for name, value in attrs:
            attributes[name] = "" if value is None else value  # a later repeat replaces
        ident = attributes.get("id")
        if ident in self.wanted and ident not in self.values:
            self.values[ident] = attributes.get("value", "")


def first_input_values(html: str | None, ids: tuple[str, ...] = FORM_STATE_IDS) -> list[str]:
    """Value of the first input with each id (exact case), "" when missing, bare or absent."""
    if html is None:
        return ["" for _ in ids]
    parser = _FirstInputs(ids)
    parser.feed(html)
    parser.close()
    return [parser.values.get(i, "") for i in ids]


def input_values(html: Column, ids: tuple[str, ...] = FORM_STATE_IDS,
                 names: tuple[str, ...] | None = None) -> Column:
    """Struct of the values of the first input with each id, fields named ``names`` (the ids
    themselves by default)."""
    names = tuple(names or ids)
    schema = T.StructType([T.StructField(n, T.StringType()) for n in names])

    @F.pandas_udf(schema)
    def read(pages: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([first_input_values(p, ids) for p in pages], columns=list(names))

    return read(html)


def form_state(html: Column) -> Column:
    """viewstate, viewstate_generator and event_validation of a login page."""
    return input_values(html, FORM_STATE_IDS, FORM_STATE_COLUMNS)
