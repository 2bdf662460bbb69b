"""Build rule expressions as Spark SQL text: points, phrases, clamped scores and levels.

Rules are assembled as SQL text in Python and parsed once by Spark
(``F.expr``).  Building the same trees call by call through the Column API
costs thousands of round trips to the JVM per job; text costs one.  The text is
plain Spark SQL, so the same rule applies to a table column, a struct field
(``site.region``) or a lambda variable inside a higher-order function.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


def q(text: str | None) -> str:
    """A SQL literal for a string (or NULL)."""
    if text is None:
        return "NULL"
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def col(sql: str) -> Column:
    return F.expr(sql)


@dataclass(frozen=True)
class Factor:
    """One scored factor: SQL for its points and for the phrase of the branch taken."""
    points: str
    phrase: str


def case(branches: Sequence[tuple[str, str]], default: str) -> str:
    whens = " ".join(f"WHEN {c} THEN {v}" for c, v in branches)
    return f"(CASE {whens} ELSE {default} END)"


def factor(branches: Sequence[tuple[str, int, str | None]], default: tuple[int, str | None]) -> Factor:
    """First matching branch wins; a null condition does not match."""
    pts = case([(c, str(p)) for c, p, _ in branches], str(default[0]))
    txt = case([(c, q(t)) for c, _, t in branches], q(default[1]))
    return Factor(pts, txt)


def total(factors: Sequence[Factor]) -> str:
    return "(" + " + ".join(f.points for f in factors) + ")"


def clamp100(x: str) -> str:
    return f"CAST(greatest(0, least(100, {x})) AS BIGINT)"


def reasons(factors: Sequence[Factor]) -> str:
    """Phrases in factor order joined by '; '; a null phrase is skipped."""
    return "concat_ws('; ', " + ", ".join(f.phrase for f in factors) + ")"


def level_from_score(score: str, bands=(80, 60, 40)) -> str:
    """Higher is better: >= 80 Low, >= 60 Medium, >= 40 High, else Critical."""
    low, med, high = bands
    return case([(f"{score} >= {low}", "'Low'"), (f"{score} >= {med}", "'Medium'"),
                 (f"{score} >= {high}", "'High'")], "'Critical'")


def category_from_delay(score: str, bands=(30, 60, 80)) -> str:
    """Higher is worse: <= 30 Low, <= 60 Medium, <= 80 High, else Critical."""
    low, med, high = bands
    return case([(f"{score} <= {low}", "'Low'"), (f"{score} <= {med}", "'Medium'"),
                 (f"{score} <= {high}", "'High'")], "'Critical'")


def risk_rank(risk: str) -> str:
    """Critical 1, High 2, Medium 3, Low 4, anything else 99 (most urgent first)."""
    return case([(f"{risk} = 'Critical'", "1"), (f"{risk} = 'High'", "2"), (f"{risk} = 'Medium'", "3"),
                 (f"{risk} = 'Low'", "4")], "99")


def promised_window(order_date: str = "order_date", promised: str = "promised_delivery_date") -> str:
    """Whole days from order to promised delivery, at least 1."""
    return f"CAST(greatest(datediff({promised}, {order_date}), 1) AS BIGINT)"
