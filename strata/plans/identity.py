"""People registered under several customer ids."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.operators.components import components
from strata.session import stored


def _name_part(name: str) -> Column:
    """Lower case, without outer white space of any kind; NULL if nothing is left."""
    return F.nullif(F.lower(F.regexp_replace(name, r"(?U)^\s+|\s+\z", "")), F.lit(""))


def _shapes(name: Column) -> Column:
    """What two names share if and only if one inserted, deleted or replaced character parts them.

    A shape is a text and a place in it: the names that have it are the text
    itself and the text with any one character put in at that place.
    """
    n = F.length(name)
    itself = F.transform(F.sequence(F.lit(1), n + 1), lambda i: F.struct(name.alias("text"), i.alias("at")))
    shorter = F.transform(F.sequence(F.lit(1), n), lambda i: F.struct(
        F.concat(name.substr(F.lit(1), i - 1), name.substr(i + 1, n)).alias("text"), i.alias("at")))
    return F.concat(itself, shorter)


def linked_customers(customers: DataFrame, demographics: DataFrame) -> DataFrame:
    """(customer_id, group_id, group_size) of every id that shares its person with another.

    Takes raw CRM customers and ERP demographics.  Two ids link if they have a
    birth date in common and names at most one character apart; links chain
    into groups, named by the smallest id.  Records without an id, a birth
    date or either name link to nothing.

    No pair of customers is compared: ids with equal names and birth dates
    point at the smallest of them, and those meet by the shapes of the name, a
    number of rows that grows with the length of names alone.
    """
    name = F.concat(_name_part("cst_firstname"), F.lit(" "), _name_part("cst_lastname"))
    named = customers.select(F.col("cst_id").alias("id"), F.col("cst_key").alias("key"), name.alias("name"))
    born = demographics.select(F.regexp_replace("cid", "^(?i)NAS", "").alias("key"), F.col("bdate").alias("born"))
    people = named.dropna().distinct().join(born.dropna().distinct(), "key").select("id", "name", "born").distinct()
    # Stored, so that the joins below deal both sides out themselves and can split a very common name.
    people = stored(people, "people")
    first = stored(people.groupBy("born", "name").agg(F.min("id").alias("low")), "people")
    same = people.join(first, ["born", "name"]).select(F.col("id").alias("big"), F.col("low").alias("small"))
    shaped = stored(first.select("born", F.explode(_shapes(F.col("name"))).alias("shape"), F.col("low").alias("id")), "people")
    met = shaped.groupBy("born", "shape").agg(F.min("id").alias("small"), F.max("id").alias("_high")).filter("small < _high")
    near = shaped.join(met, ["born", "shape"]).select(F.col("id").alias("big"), "small")
    found = stored(components(same.unionByName(near).filter("big > small")), "people")
    sizes = found.groupBy(F.col("component").alias("group_id")).agg((F.count("*") + 1).alias("group_size"))
    members = found.select(F.col("node").alias("customer_id"), F.col("component").alias("group_id"))
    smallest = sizes.select(F.col("group_id").alias("customer_id"), "group_id")
    return members.unionByName(smallest).join(sizes, "group_id").select("customer_id", "group_id", "group_size")
