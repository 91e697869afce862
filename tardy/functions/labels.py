"""Presentation columns of the serving views."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Vehicle-type codes of the stop registry and their labels; any other text,
# or NULL, reads as Unknown.
VEHICLE_LABELS = {"0": "Tram", "1": "Subway/metro", "2": "Rail", "3": "Bus", "4": "Ferry"}
UNKNOWN_VEHICLE = "Unknown"


def vehicle_label(code: Column) -> Column:
    """Label of a vehicle-type code, compared as exact text."""
    lookup = F.create_map(*[F.lit(x) for kv in VEHICLE_LABELS.items() for x in kv])
    return F.coalesce(F.try_element_at(lookup, code), F.lit(UNKNOWN_VEHICLE))


def heat_weight(avg_arrival_delay: Column) -> Column:
    """Heat-map weight of a stop: arrival delay plus one, NULL counted as 0."""
    return F.coalesce(avg_arrival_delay, F.lit(0.0)) + F.lit(1.0)


def capped_intensity(weight: Column, max_intensity: float = 1000.0) -> Column:
    """Weight scaled by the intensity cap and clamped to [0, 1]."""
    return F.greatest(F.lit(0.0), F.least(F.lit(1.0), weight / F.lit(float(max_intensity))))


def delay_in_words(seconds: Column) -> Column:
    """A delay as relative-time words without sign ("10 minutes").

    s = round(|delay|) seconds (NULL as 0, halves up); up to 44 s "a few
    seconds", up to 89 s "a minute", then minutes up to 44, "an hour" up to
    89 minutes, hours up to 21, "a day" up to 35 hours, then days.  What rounds
    to one hour or one day is also "an hour" or "a day".
    """
    s = F.round(F.abs(F.coalesce(seconds.cast("double"), F.lit(0.0))))
    m = F.round(s / 60)
    h = F.round(s / 3600)
    d = F.round(s / 86400)

    def n(x: Column) -> Column:
        return x.cast("bigint").cast("string")

    return (F.when(s <= 44, F.lit("a few seconds"))
            .when(s <= 89, F.lit("a minute"))
            .when(m <= 44, F.concat(n(m), F.lit(" minutes")))
            .when((m <= 89) | (h == 1), F.lit("an hour"))
            .when(h <= 21, F.concat(n(h), F.lit(" hours")))
            .when((h <= 35) | (d == 1), F.lit("a day"))
            .otherwise(F.concat(n(d), F.lit(" days"))))
