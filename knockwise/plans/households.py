"""Households of voter-file people linked by shared addresses or phones."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from knockwise.operators.components import connected_components, with_component_size

MIN_PHONE_DIGITS = 10


def clean_text(c: str) -> Column:
    """Upper-cased text without outer white space and with single spaces inside."""
    return F.upper(F.trim(F.regexp_replace(F.col(c), r"\s+", " ")))


def address_key(line: str = "address_line1", city: str = "city") -> Column:
    """Normalised 'STREET|CITY'; NULL when either part is NULL or blank."""
    a, c = clean_text(line), clean_text(city)
    return F.when((F.length(a) > 0) & (F.length(c) > 0), F.concat(F.lit("A|"), a, F.lit("|"), c))


def phone_key(number: str) -> Column:
    """Digits of a phone number; NULL when fewer than ten digits remain."""
    digits = F.regexp_replace(F.col(number), r"\D", "")
    return F.when(F.length(digits) >= MIN_PHONE_DIGITS, F.concat(F.lit("P|"), digits))


def household_components(persons: DataFrame, phones: DataFrame) -> DataFrame:
    """person_id, component_id (smallest id in the component), component_size."""
    people = persons.select(F.col("person_id").alias("member")).distinct()
    by_address = persons.select(F.col("person_id").alias("member"), address_key().alias("key"))
    by_phone = phones.select(
        F.col("person_id").alias("member"),
        F.explode(F.array(phone_key("cell_phone"), phone_key("land_phone"))).alias("key"),
    ).join(people, "member", "left_semi")
    edges = by_address.unionByName(by_phone).where(F.col("key").isNotNull())
    components = connected_components(people, edges)
    return with_component_size(components).select(
        F.col("member").alias("person_id"),
        F.col("component").alias("component_id"),
        "component_size",
    )
