"""Customer attributes derived from the raw tuple: name parts, age and age band."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Titles dropped from the front of a name when matching people, lower case.
NAME_TITLES = ["dr.", "mr.", "mrs.", "ms.", "prof."]


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _tokens(full_name: str | Column) -> Column:
    # Split at every single space, keeping empty tokens between doubled spaces.
    return F.split(_col(full_name), " ", -1)


def first_name(full_name: str | Column) -> Column:
    """Token 0 of the name; a title such as 'Dr.' is the first name."""
    return F.get(_tokens(full_name), 0)


def last_name(full_name: str | Column) -> Column:
    """Token 1 of the name, NULL for a one-word name."""
    return F.get(_tokens(full_name), 1)


def age_from(birthdate: str | Column, as_of: dt.date | str | Column) -> Column:
    """Calendar-year difference, birthday ignored; NULL for a NULL birthdate."""
    ref = as_of if isinstance(as_of, Column) else F.lit(dt.date.fromisoformat(str(as_of)))
    return (F.year(ref) - F.year(_col(birthdate))).cast("int")


def age_group(age: str | Column) -> Column:
    """Four bands; a NULL age falls in 'Senior Adults'."""
    a = _col(age)
    return (
        F.when(a < 18, F.lit("Teens"))
        .when((a >= 18) & (a < 35), F.lit("Young Adults"))
        .when((a >= 35) & (a < 50), F.lit("Middle-Aged Adults"))
        .otherwise(F.lit("Senior Adults"))
    )


def normalized_name(full_name: str | Column) -> Column:
    """Lower case, trimmed, runs of spaces collapsed, one leading title dropped."""
    squeezed = F.regexp_replace(F.trim(F.lower(_col(full_name))), " +", " ")
    titles = "|".join(t.replace(".", r"\.") for t in NAME_TITLES)
    return F.regexp_replace(squeezed, rf"^(?:{titles}) ", "")
