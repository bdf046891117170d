"""Extract ids from FHIR references such as ``Patient/<id>``."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def referenced_id(reference: Column | str) -> Column:
    """Return the second ``/``-separated segment of a reference, or ``''`` if it has no slash.

    The warehouse uses this rule. It parses ``Patient/a/_history/2`` as ``a``.
    """
    return F.split_part(reference, F.lit("/"), F.lit(2))


def reference_tail(reference: Column | str) -> Column:
    """Return all text after the first slash of a reference, or null if there is none.

    Answers computed directly from an export use this rule. It parses ``Patient/a/b`` as ``a/b``.
    """
    slash_pos = F.instr(reference, "/")
    return F.when(
        (slash_pos > 0) & (slash_pos < F.length(reference)),
        F.substr(reference, slash_pos + 1),
    )


def event_patient_id() -> Column:
    """The ``patient_id`` that a row's ``patient_reference`` column names."""
    return referenced_id("patient_reference").alias("patient_id")


def event_patient_id_or_null() -> Column:
    """Like ``event_patient_id``, but return null for an empty id, for counting distinct patients."""
    return F.nullif(event_patient_id(), F.lit("")).alias("patient_id")


def site_id() -> Column:
    """Extract ``location_id`` from the ``site`` reference, or null if it has no id."""
    return F.nullif(referenced_id("site"), F.lit("")).alias("location_id")
