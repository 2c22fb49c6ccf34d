"""Reading a DataFrame's plans as text through the public ``explain``."""

from __future__ import annotations

import contextlib
import io


def plan_text(df, mode: str = "extended") -> str:
    """What ``df.explain(mode)`` prints: parsed, analyzed, optimized and physical plans."""
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode)
    return out.getvalue()


def physical_plan(df) -> str:
    """The physical plan (the final adaptive plan once the DataFrame has run)."""
    return plan_text(df).split("== Physical Plan ==", 1)[1]


def optimized_plan(df) -> str:
    text = plan_text(df)
    return text.split("== Optimized Logical Plan ==", 1)[1].split("== Physical Plan ==", 1)[0]
