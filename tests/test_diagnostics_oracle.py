"""Diagnostics and column profile against the DuckDB reference SQL."""

from __future__ import annotations

import pytest

from sprocket.plans import diagnostics, diagnostics_sql
from tests.compare import assert_same_rows


def test_long_text_found_where_present(spark, sf0001):
    # The smallest table set holds one customer last name over the limit.
    from tests.compare import duck_connection

    con = duck_connection(sf0001)
    n = assert_same_rows(diagnostics.enforce_text_length(spark, sf0001), con, diagnostics_sql.ENFORCE_TEXT_LENGTH_SQL)
    assert n >= 1
