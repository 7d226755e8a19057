"""File naming rules for lanelets and path helpers.

A lanelet's stored file is named ``<run>_<lane>[_nonhuman][#<index>].<ext>``. The rules change at
fixed run numbers, given here as parameters with the values in use.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from tagcatalog.functions.values import col


@dataclass(frozen=True)
class NamingRules:
    """Run cut-offs of the naming scheme.

    Runs up to ``nonhuman_until_special`` (for the ``special_taxa``) or ``nonhuman_until`` (all
    other taxa, including unknown) carry ``_nonhuman``. Runs up to ``bam_until`` are BAM, later
    ones CRAM. The archive named files ``.srf`` below ``srf_below``.
    """

    special_taxa: tuple = (7165, 7173, 30066, 62324)
    nonhuman_until_special: int = 6750
    nonhuman_until: int = 7100
    bam_until: int = 10300
    srf_below: int = 5750


DEFAULT_RULES = NamingRules()


def lanelet_filename(run, position, tag_index, taxon, rules: NamingRules = DEFAULT_RULES) -> Column:
    """The stored file name of a lanelet; NULL when run or position is NULL."""
    run, position, tag_index, taxon = col(run), col(position), col(tag_index), col(taxon)
    special = taxon.isin(list(rules.special_taxa)) & taxon.isNotNull()
    nonhuman = F.when(special, run <= rules.nonhuman_until_special).otherwise(run <= rules.nonhuman_until)
    return F.concat(
        run.cast("string"),
        F.lit("_"),
        position.cast("string"),
        F.when(nonhuman, F.lit("_nonhuman")).otherwise(F.lit("")),
        F.when(tag_index.isNotNull(), F.concat(F.lit("#"), tag_index.cast("string"))).otherwise(F.lit("")),
        F.when(run <= rules.bam_until, F.lit(".bam")).otherwise(F.lit(".cram")),
    )


def archive_name(name, run, rules: NamingRules = DEFAULT_RULES) -> Column:
    """The name the archive used for a file: ``.bam`` became ``.srf`` for early runs."""
    name, run = col(name), col(run)
    return F.when(run < rules.srf_below, F.replace(name, F.lit(".bam"), F.lit(".srf"))).otherwise(name)


def basename(name) -> Column:
    """Text before the first dot."""
    return F.substring_index(col(name), ".", 1)


def extension(name) -> Column:
    """Text after the last dot, or '' when there is no dot."""
    return F.regexp_extract(col(name), r"\.([^.]*)$", 1)


def strip_bam_cram(name) -> Column:
    """The lanelet name: the file name without a trailing ``.cram`` or ``.bam``."""
    return F.regexp_replace(col(name), r"\.(cram|bam)$", "")


def path_has_any(path, fragments, ignore_case: bool = True) -> Column:
    """True when the path contains any of the literal fragments."""
    p = F.lower(col(path)) if ignore_case else col(path)
    cond = F.lit(False)
    for frag in fragments:
        cond = cond | p.contains(frag.lower() if ignore_case else frag)
    return cond


def is_bam_or_cram(path) -> Column:
    p = col(path)
    return p.endswith(".bam") | p.endswith(".cram")


def valid_study_code(code) -> Column:
    """A study code is valid when it starts with four digits."""
    return F.coalesce(col(code).rlike(r"^[0-9]{4}"), F.lit(False))
