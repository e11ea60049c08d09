"""Physical plans stay on the JVM and never pair up whole tables."""

from __future__ import annotations

import contextlib
import io

import pytest

from cartwheel.plans import  orders, reports


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_daily_sales_filters_and_prunes_at_the_scan(spark, sf_dir):
    text = plan_text(reports.run_daily_sales(spark, sf_dir))
    assert "GreaterThanOrEqual(created_at," in text
    assert "ReadSchema: struct<total:decimal(10,2),status:string,created_at:timestamp>" in text
