"""Decode stored portal postback replies.

An asynchronous postback answers with pipe-separated frames ``length|type|id|content|``. A
redirect frame carries an URL-encoded target: an error page with an exception id, or the login
page with a doubly encoded return URL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

REDIRECT_FRAME = r"^(?:1\|#\|\|4\|)?\d+\|pageRedirect\|\|([^|]*)\|"
LOGIN_PATH = "/Login"
ERROR_PATH = "/PrivateError.aspx"


def reply_text(content: Column) -> Column:
    """Reply bytes as UTF-8 text; invalid bytes are replaced when the text is read."""
    return content.cast("string")


def url_decode_keep_plus(text: Column) -> Column:
    """Percent-decode once, keeping '+' as is; null on a malformed escape."""
    return F.try_url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))


def query_value(url: Column, name: str) -> Column:
    """Raw value of the first ``name=`` parameter in the query part of ``url``; null if absent."""
    query = F.regexp_extract(url, r"^[^?]*\?(.*)$", 1)
    has_query = F.instr(url, "?") > 0
    pattern = rf"(?:^|&){name}=([^&]*)"
    return F.when(has_query & query.rlike(pattern), F.regexp_extract(query, pattern, 1))


def decode(content: Column, status: Column, login_path: str = LOGIN_PATH, error_path: str = ERROR_PATH) -> dict[str, Column]:
    """outcome, target, exception_id and return_url of one stored reply."""
    text = reply_text(content)
    is_redirect = F.coalesce(text.rlike(REDIRECT_FRAME), F.lit(False))
    target = F.when(is_redirect, url_decode_keep_plus(F.regexp_extract(text, REDIRECT_FRAME, 1)))
    path = F.substring_index(target, "?", 1)
    outcome = (
        F.when(F.coalesce(status != 200, F.lit(True)), "http_error")
        .when(~is_redirect, "ok")
        .when(path == login_path, "login_required")
        .when(path == error_path, "server_error")
        .otherwise("redirect")
    )
    exception_id = F.when(outcome == "server_error", query_value(target, "ExceptionIdentifier"))
    return_url = F.when(outcome == "login_required", url_decode_keep_plus(query_value(target, "ReturnUrl")))
    return {"outcome": outcome, "target": target, "exception_id": exception_id, "return_url": return_url}
