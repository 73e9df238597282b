"""Match leads without an email to bookings by fuzzy name matching and time proximity.

Two names are similar if deleting at most one character from each makes them equal, which covers
one insertion, deletion, substitution or transposition. These deletion variants serve as blocking
keys. For each of a lead's keys, an as-of join finds the nearest booking before and after the lead,
which avoids pairwise name comparison. A classifier scores the candidates, and is trained on leads
whose email provides a ground-truth label.
"""

from __future__ import annotations

import re
import unicodedata

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from funnel_analytics.bookings.transform import current_bookings
from funnel_analytics.functions.text import normalize_email
from funnel_analytics.functions.times import (
    DAY_MICROS,
    HOUR_MICROS,
    parse_iso_timestamp,
)
from funnel_analytics.journeys.conversion import CONVERSION_WINDOW_DAYS
from funnel_analytics.leads.owners import get_latest_owners
from funnel_analytics.models.classifier import (
    ModelStore,
    fit_classifier,
    with_probability,
)
from funnel_analytics.operators.joins import skew_aware_join
from funnel_analytics.operators.ranking import latest_per_key
from funnel_analytics.operators.timeline import join_as_of
from funnel_analytics.sources.data_root import DataRoot
from funnel_analytics.sources.scratch import materialize

MODEL_NAME = "lead_invitee_match"

# Characters that transliterate to two ASCII letters.
_LIGATURES = {"ß": "ss", "æ": "ae", "œ": "oe", "þ": "th"}
# Accented Latin, Greek and Cyrillic letters are all below this code point.
_ALPHABET_CODE_POINT_LIMIT = 0x2000

# A lead is sometimes entered just after its call was booked.
_ENTRY_LAG_HOURS = 1
_TRAIN_FRACTION = 0.8
_FEATURES = ["same_name", "name_and_gap"]


def match_leads(
    root: DataRoot,
    leads: DataFrame,
    owners: DataFrame,
    bookings: DataFrame,
    threshold: float = 0.5,
) -> DataFrame:
    """Return the best booking match for each lead without an email, if it meets `threshold`.

    The model is saved with metrics computed on the most recent 20% of leads that have an email.
    `recall` covers all such leads with a booking under the same email within the conversion window,
    and `missed_by_blocking` counts those whose booking was never generated as a candidate.
    """
    prepared_leads = materialize(_prepare_leads(leads, owners), "named-leads")
    invitees = materialize(_prepare_invitees(bookings), "named-bookings")
    candidates = materialize(
        _generate_candidate_pairs(prepared_leads, invitees), "name-candidates"
    )
    leads_with_email = prepared_leads.filter(F.isnotnull("email"))
    (cutoff,) = leads_with_email.agg(F.percentile("lead_day", _TRAIN_FRACTION)).first()
    is_training = F.col("lead_day") <= F.lit(cutoff)
    labeled = candidates.filter(F.isnotnull("same_person"))
    model = fit_classifier(labeled.filter(is_training), _FEATURES, "same_person")

    def select_best_matches(pairs: DataFrame) -> DataFrame:
        order_by = ["match_probability", -F.abs("hours_to_book"), "booking_id"]
        scored = with_probability(model, pairs, "match_probability")
        return latest_per_key(
            scored, ["lead_id"], order_by, findable=F.max("same_person")
        )

    is_accepted = F.col("match_probability") >= threshold
    true_pairs = _find_nearest_bookings(
        leads_with_email.filter(~is_training), invitees, "email"
    )
    metrics = _evaluate_matches(
        select_best_matches(labeled.filter(~is_training)), true_pairs, is_accepted
    )
    ModelStore(root, MODEL_NAME).save(model, metrics)
    matches = select_best_matches(candidates.filter("NOT has_email")).filter(
        is_accepted
    )
    detail_cols = ["lead_name", "invitee_name", "hours_to_book", "match_probability"]
    return matches.select("lead_id", "booking_id", "invitee_email", *detail_cols)


def _evaluate_matches(
    best_matches: DataFrame, true_pairs: DataFrame, is_accepted: Column
) -> DataFrame:
    paired_leads = true_pairs.select("lead_id", F.lit(True).alias("paired")).distinct()
    true_positives = F.count_if(is_accepted & F.col("same_person"))
    return best_matches.join(paired_leads, "lead_id", "full").agg(
        F.count("paired").alias("known_pairs"),
        F.try_divide(true_positives, F.count_if(is_accepted)).alias("precision"),
        F.try_divide(true_positives, F.count("paired")).alias("recall"),
        (F.count("paired") - F.count_if("findable")).alias("missed_by_blocking"),
    )


def _prepare_leads(leads: DataFrame, owners: DataFrame) -> DataFrame:
    latest_owners = get_latest_owners(
        owners.select("lead_id", "available_at", "lead_email")
    )
    created_micros = F.unix_micros(
        F.coalesce(parse_iso_timestamp(F.col("date_created")), "processed_at")
    )
    return leads.join(
        latest_owners.toDF("lead_id", "latest_email"), "lead_id", "left"
    ).select(
        "lead_id",
        _normalized_lines("display_name"),
        created_micros.alias("created"),
        F.floor(created_micros / DAY_MICROS).alias("lead_day"),
        F.coalesce(
            normalize_email("latest_email"), normalize_email("lead_email")
        ).alias("email"),
    )


def _prepare_invitees(bookings: DataFrame) -> DataFrame:
    email = normalize_email("invitee_email").alias("email")
    return current_bookings(bookings, "invitee_name", "booked_at", email).select(
        "booking_id",
        _normalized_lines("invitee_name"),
        F.unix_micros("booked_at").alias("booked"),
        "email",
        F.lit(None).cast("string").alias("name"),
    )


def _generate_candidate_pairs(leads: DataFrame, invitees: DataFrame) -> DataFrame:
    """Pair each lead with its nearest bookings by exact name and by each deletion variant."""
    name_lines = leads.select("lines").union(invitees.select("lines"))
    boilerplate = _find_boilerplate_lines(name_lines)

    def explode_names(df: DataFrame) -> DataFrame:
        first_lines = df.withColumn("name", F.get("lines", 0)).filter(
            F.isnotnull("name")
        )
        other_lines = df.withColumn("name", F.explode(_lines_after_first()))
        return first_lines.unionByName(
            skew_aware_join(other_lines, boilerplate, "name", "left_anti")
        ).drop("lines")

    blocking_keys = materialize(
        _build_blocking_keys(explode_names(name_lines).distinct()), "name-keys"
    )

    def with_name_keys(df: DataFrame) -> DataFrame:
        with_exact_key = df.withColumn("name_key", F.xxhash64("name"))
        return with_exact_key.unionByName(df.join(blocking_keys, "name"))

    hours = F.col("hours_to_book")
    same_name = F.col("name") == F.col("booking.name")
    name_and_gap = F.concat_ws(
        " ", same_name, hours < 0, F.floor(F.log2(F.abs(hours) + 1))
    )
    return (
        _find_nearest_bookings(
            with_name_keys(explode_names(leads)),
            with_name_keys(explode_names(invitees)),
            "name_key",
        )
        .select(
            "lead_id",
            "lead_day",
            "booking.booking_id",
            F.col("name").alias("lead_name"),
            F.col("booking.name").alias("invitee_name"),
            F.col("booking.email").alias("invitee_email"),
            hours,
            same_name.alias("same_name"),
            name_and_gap.alias("name_and_gap"),
            F.isnotnull("email").alias("has_email"),
            (F.col("email") == F.col("booking.email")).alias("same_person"),
        )
        .distinct()
    )


def _find_nearest_bookings(
    leads: DataFrame, invitees: DataFrame, join_key: str
) -> DataFrame:
    """Join each lead to its previous and next `booking` on `join_key`, within the time limits."""

    def explode_directions(df: DataFrame, time_col: str) -> DataFrame:
        # Negating the timestamps turns the backward as-of join into a forward one.
        directed = df.withColumn("direction", F.explode(F.lit([1, -1])))
        return directed.withColumn("at", F.col("direction") * F.col(time_col))

    booking = F.struct(
        (-F.col("at")).alias("order"), "booking_id", "booked", "email", "name"
    )
    lead_events = explode_directions(leads, "created")
    booking_events = explode_directions(invitees, "booked").withColumn(
        "booking", booking
    )
    hours = (F.col("booking.booked") - F.col("created")) / HOUR_MICROS
    return (
        join_as_of(
            lead_events,
            booking_events,
            [join_key, "direction"],
            "at",
            {"booking": F.min},
        )
        .withColumn("hours_to_book", hours)
        .filter(hours.between(-_ENTRY_LAG_HOURS, CONVERSION_WINDOW_DAYS * 24))
    )


def _find_boilerplate_lines(name_lines: DataFrame) -> DataFrame:
    """Return lines that follow multiple distinct first lines, and so are unlikely to be names."""
    other_lines = name_lines.select(
        F.get("lines", 0).alias("first"), F.explode(_lines_after_first()).alias("name")
    )
    flagged_lines = other_lines.groupBy("name").agg(
        (F.min("first") < F.max("first")).alias("recurs")
    )
    return flagged_lines.filter("recurs").select("name")


def _build_blocking_keys(names: DataFrame) -> DataFrame:
    """Return `(name, name_key)` for each deletion variant shared by multiple names.

    A key is the XOR of the hashes of each character and its position. Deleting a character shifts
    the later ones left by one, so two cumulative XORs produce all of a name's keys in time linear
    in its length. Only names one character longer can share a variant, so blocks stay small.
    """
    names = names.withColumn("name_id", F.xxhash64("name"))
    # Deleting the trailing empty match leaves the name intact, to match names one character longer.
    letters = F.posexplode(F.regexp_extract_all("name", F.lit(r".|\z"), 0)).alias(
        "place", "letter"
    )
    running_window = Window.partitionBy("name_id").orderBy("place")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    def hash_letter(shift: int) -> Column:
        value = F.xxhash64("letter", F.col("place") - shift)
        return F.when(F.col("letter") != "", value).otherwise(0)

    prefix_hash = (
        F.bit_xor(hash_letter(0)).over(running_window).bitwiseXOR(hash_letter(0))
    )
    suffix_hash = (
        F.bit_xor(hash_letter(1))
        .over(full_window)
        .bitwiseXOR(F.bit_xor(hash_letter(1)).over(running_window))
    )
    return (
        names.select("name_id", letters)
        .select("name_id", prefix_hash.bitwiseXOR(suffix_hash).alias("name_key"))
        .groupBy("name_key")
        .agg(F.collect_set("name_id").alias("name_ids"))
        .filter(F.size("name_ids") > 1)
        .select("name_key", F.explode("name_ids").alias("name_id"))
        .join(names, "name_id")
        .select("name", "name_key")
    )


def _normalized_lines(column: str) -> Column:
    """Split the text into lines and normalize each, since users paste notes into name fields."""
    return F.array_remove(
        F.transform(F.split(column, r"\R"), _normalize_name), ""
    ).alias("lines")


def _lines_after_first() -> Column:
    return F.slice("lines", 2, F.size("lines"))


def _normalize_name(text: Column) -> Column:
    """Lowercase a name, strip accents and punctuation, and sort its words alphabetically."""
    accent_map = _build_accent_map()
    normalized = F.translate(
        F.lower(text), "".join(accent_map), "".join(accent_map.values())
    )
    for ligature, replacement in _LIGATURES.items():
        normalized = F.replace(normalized, F.lit(ligature), F.lit(replacement))
    normalized = F.regexp_replace(normalized, r"['’\p{M}]", "")
    words = F.regexp_extract_all(normalized, F.lit(r"[\p{L}\p{N}]+"), 0)
    return F.array_join(F.sort_array(words), " ")


def _build_accent_map() -> dict[str, str]:
    """Map accented lowercase letters to their base letters, using Unicode character names."""
    chars_by_name = {
        unicodedata.name(chr(code), ""): chr(code)
        for code in range(_ALPHABET_CODE_POINT_LIMIT)
    }
    base_names = {
        name: re.sub(" WITH .*|DOTLESS ", "", name)
        for name in chars_by_name
        if "SMALL" in name
    }
    return {
        chars_by_name[name]: chars_by_name[base]
        for name, base in base_names.items()
        if name != base in chars_by_name
    }
