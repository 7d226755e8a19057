"""tagcatalog: a Spark-native catalog of sequencing files, samples and their multi-valued tags.

The library keeps a catalog of stored files and the samples they belong to, each carrying
entity-attribute-value tags. It syncs that catalog from laboratory (LIMS) extracts, a storage
listing and archive submissions; selects files by tag and flattens their tags into release
manifests; pivots and summarises metadata; keeps provenance and a change log; and checks and
reconciles the results against their sources. Every operator is a DataFrame-to-DataFrame
function so Catalyst can optimise, prune and push filters into the scans.
"""

from tagcatalog.model import Catalog, Sources, load_catalog, load_sources

__all__ = ["Catalog", "Sources", "load_catalog", "load_sources"]
