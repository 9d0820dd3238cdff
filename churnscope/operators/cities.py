"""One name for all spellings of a city, as buyers and sellers typed it.

Spellings are compared as plain text: without accents, case, padding and a
trailing ``/ state``. Plain texts that share a zip code prefix and differ in at
most two characters name the same city, and so do all that such links connect.
"""

from __future__ import annotations

import unicodedata
from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from churnscope.functions.components import connected_components
from churnscope.session import checkpoint_dir

MOST_EDITS = 2


@F.pandas_udf(StringType())
def plain_text(city: pd.Series) -> pd.Series:
    """The part before a slash in lower case, without accents and spare white space."""

    def plain(text: str) -> str:
        letters = unicodedata.normalize("NFD", text.split("/", 1)[0])
        return " ".join("".join(c for c in letters if not unicodedata.combining(c)).lower().split())

    return city.map(plain)


def place_records(buyers: DataFrame, sellers: DataFrame) -> DataFrame:
    """``state``, ``zip``, ``spelling`` and number of ``records`` for all rows with a city."""
    sides = [
        df.select(
            F.regexp_replace(F.upper(f"{side}_state"), r"^\s+|\s+$", "").alias("state"),
            F.col(f"{side}_zip_code_prefix").alias("zip"),
            F.col(f"{side}_city").alias("spelling"),
        )
        for df, side in ((buyers, "customer"), (sellers, "seller"))
    ]
    rows = reduce(lambda a, b: a.unionByName(b), sides).where("spelling IS NOT NULL")
    return rows.groupBy("state", "zip", "spelling").agg(F.count(F.lit(1)).alias("records"))


def similar_texts(places: DataFrame, most_edits: int = MOST_EDITS) -> DataFrame:
    """Pairs ``a`` < ``b`` of plain texts that share state and zip code prefix and are at most
    ``most_edits`` edits apart.

    Only different texts of one zip code prefix are compared with each other,
    however many records it has.
    """
    texts = places.select("state", "zip", "text").distinct()
    other = texts.select(F.col("state").alias("_s"), F.col("zip").alias("_z"), F.col("text").alias("b"))
    near = (F.abs(F.char_length("text") - F.char_length("b")) <= most_edits) & (F.levenshtein("text", "b", most_edits) >= 0)
    pairs = texts.join(other, F.col("state").eqNullSafe(F.col("_s")) & F.col("zip").eqNullSafe(F.col("_z")) & (F.col("text") < F.col("b")) & near)
    return pairs.select("state", F.col("text").alias("a"), "b").distinct()


def city_spellings(buyers: DataFrame, sellers: DataFrame, most_edits: int = MOST_EDITS) -> DataFrame:
    """The city that each spelling stands for, per state.

    Returns one row per ``state`` and ``spelling`` as stored, with its number
    of ``records`` and ``city``: the most frequent plain text among all
    spellings of that city, the first in code-point order among equals. States
    are compared in upper case without padding, and an unknown one counts as a
    state. Rows without any text for the city are left out.
    """
    records = place_records(buyers, sellers)
    checkpoint_dir(records.sparkSession)
    plain = records.select("spelling").distinct().select("spelling", plain_text("spelling").alias("text")).where("text <> ''")
    places = records.join(plain, "spelling").checkpoint()

    def node(text: str) -> Column:
        # A plain text has no slash, so this tells all states and texts apart.
        return F.concat(F.coalesce(F.concat(F.lit("="), "state"), F.lit("")), F.lit("/"), text)

    links = similar_texts(places, most_edits).select(node("a").alias("a"), node("b").alias("b"))
    places = places.select("state", "spelling", "records", "text", node("text").alias("node"))
    places = places.join(connected_components(links), "node", "left").withColumn("component", F.coalesce("component", "node"))
    used = places.groupBy("component", "text").agg(F.sum("records").alias("n"))
    names = used.groupBy("component").agg(F.min(F.struct((-F.col("n")).alias("rank"), "text")).alias("best"))
    cities = places.join(names, "component")
    return cities.groupBy("state", "spelling", F.col("best.text").alias("city")).agg(F.sum("records").alias("records")).select(
        "state", "spelling", "records", "city"
    )


# Reference SQL (DuckDB, raw tables as views) stating what the query returns.

CITY_SPELLINGS_SQL = r"""
WITH RECURSIVE records AS (
    SELECT upper(trim(customer_state)) AS state, customer_zip_code_prefix AS zip, customer_city AS spelling FROM buyers
    UNION ALL
    SELECT upper(trim(seller_state)), seller_zip_code_prefix, seller_city FROM sellers
), places AS (
    SELECT *, coalesce(state, '?') AS s,
           trim(regexp_replace(lower(strip_accents(split_part(spelling, '/', 1))), '\s+', ' ', 'g')) AS text
    FROM records WHERE spelling IS NOT NULL
), texts AS (
    SELECT DISTINCT s, zip, text FROM places WHERE text <> ''
), links AS (
    SELECT DISTINCT a.s, a.text AS a, b.text AS b
    FROM texts a JOIN texts b ON a.s = b.s AND a.zip = b.zip AND levenshtein(a.text, b.text) <= 2
), reached AS (
    SELECT s, a, b FROM links
    UNION
    SELECT r.s, r.a, l.b FROM reached r JOIN links l ON l.s = r.s AND l.a = r.b
), groups AS (
    SELECT s, a AS text, min(b) AS component FROM reached GROUP BY ALL
), names AS (
    SELECT s, component, text, row_number() OVER (PARTITION BY s, component ORDER BY count(*) DESC, text) AS rank
    FROM places JOIN groups USING (s, text) GROUP BY s, component, text
)
SELECT state, spelling, count(*) AS records, n.text AS city
FROM places p JOIN groups g USING (s, text) JOIN names n ON n.s = g.s AND n.component = g.component AND n.rank = 1
GROUP BY state, spelling, n.text
"""
