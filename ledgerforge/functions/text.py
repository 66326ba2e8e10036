"""Text cleansing expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Cell values the action converter treats as missing.
MISSING_TOKENS = ["", "None"]


def col_(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def blank_to_null(c) -> Column:
    """Right-trim; a value made only of spaces becomes NULL."""
    return F.nullif(F.rtrim(col_(c)), F.lit(""))


def trim_blank_to_null(c) -> Column:
    """Trim both ends; an empty result becomes NULL."""
    return F.nullif(F.trim(col_(c)), F.lit(""))


def missing_to_null(c, tokens=MISSING_TOKENS) -> Column:
    """A string equal to one of the missing-value tokens becomes NULL."""
    c = col_(c)
    return F.when(c.isin(*tokens), F.lit(None).cast("string")).otherwise(c)


def upper_full(c) -> Column:
    """Upper-case with the full Unicode mapping ('ß' becomes 'SS').

    Spark's ``upper`` already applies Java's full case mapping.
    """
    return F.upper(col_(c))


def gender_code(c) -> Column:
    """'m'/'f' become 'M'/'F'; anything else, NULL included, becomes 'U'.

    Only lower-case letters qualify, as in the warehouse's cleansing rule.
    """
    c = col_(c)
    return F.when(c.isin("m", "f"), F.upper(c)).otherwise(F.lit("U"))


def gender_any_case(c) -> Column:
    """Trimmed, upper-cased M or F; anything else becomes 'U'."""
    u = F.upper(F.trim(col_(c)))
    return F.when(u.isin("M", "F"), u).otherwise(F.lit("U"))


def format_phone(country, area, local, ext) -> Column:
    """'+C (A) L', '(A) L' or 'L', with a non-NULL extension appended.

    NULL when the local number is missing, or when a country code is
    present without an area code.
    """
    c, a, l, x = (col_(v) for v in (country, area, local, ext))
    base = (F.when(c.isNotNull() & a.isNotNull() & l.isNotNull(),
                   F.concat(F.lit("+"), c, F.lit(" ("), a, F.lit(") "), l))
            .when(c.isNull() & a.isNotNull() & l.isNotNull(),
                  F.concat(F.lit("("), a, F.lit(") "), l))
            .when(c.isNull() & a.isNull() & l.isNotNull(), l))
    return F.when(x.isNotNull(), F.concat(base, x)).otherwise(base)


# Marketing nameplate rules: label and the prospect columns they test.
def _nameplate_conditions(p: str = "") -> dict[str, Column]:
    def c(name):
        return F.col(f"{p}{name}")
    return {
        "HighValue": (c("networth") > 1000000) | (c("income") > 200000),
        "Expenses": (c("numberchildren") > 3) | (c("numbercreditcards") > 5),
        "Boomer": c("age") > 45,
        "MoneyAlert": (c("income") < 50000) | (c("creditrating") < 600)
        | (c("networth") < 100000),
        "Spender": (c("numbercars") > 3) | (c("numbercreditcards") > 7),
        "Inherited": (c("age") < 25) & (c("networth") > 1000000),
    }


# Rule orders: the customer dimension tests HighValue first, the prospect
# table tests Boomer first.
CUSTOMER_NAMEPLATE_ORDER = ["HighValue", "Expenses", "Boomer", "MoneyAlert",
                            "Spender", "Inherited"]
PROSPECT_NAMEPLATE_ORDER = ["Boomer", "HighValue", "Expenses", "MoneyAlert",
                            "Spender", "Inherited"]


def nameplate(order: list[str], prefix: str = "") -> Column:
    """Label of the first rule that holds (a comparison with NULL never
    holds); NULL when none does."""
    conds = _nameplate_conditions(prefix)
    expr = None
    for label in order:
        cond = F.coalesce(conds[label], F.lit(False))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr
