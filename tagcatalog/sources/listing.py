"""The storage listing: one JSON document per fetch of one sample's stored files.

A body is a JSON array of ``{collection, data_object, size, avus: [{attribute, value}]}``. Bodies
that do not parse as such an array are rejected whole and go to a quarantine table; the sync
never stops on them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tagcatalog.functions.values import as_int, json_record

AVU = T.StructType([
    T.StructField("attribute", T.StringType()),
    T.StructField("value", T.StringType()),
])
LISTED_OBJECT = T.StructType([
    T.StructField("collection", T.StringType()),
    T.StructField("data_object", T.StringType()),
    T.StructField("size", T.StringType()),
    T.StructField("avus", T.ArrayType(AVU)),
])
BODY_SCHEMA = T.ArrayType(LISTED_OBJECT)


def _parsed(listing: DataFrame, valid: bool) -> DataFrame:
    """The fetches whose body is (or is not) a JSON array of listed objects as a whole, with these as ``objects``.

    The test runs inside a generator, which Spark does not copy, so that every body is parsed once.
    """

    def sound(record: Column) -> Column:
        whole = record["corrupt"].isNull() & record["value"].isNotNull() & ~F.exists(record["value"], lambda o: o.isNull())
        return F.coalesce(whole, F.lit(False)) == F.lit(valid)

    record = F.filter(F.array(json_record(F.col("body"), BODY_SCHEMA)), sound)
    return listing.select("*", F.explode(record).alias("_record")).withColumn("objects", F.col("_record.value")).drop("_record")


def rejected_fetches(listing: DataFrame) -> DataFrame:
    """Fetches whose body is not a valid listing document, with the raw body, for quarantine."""
    return _parsed(listing, valid=False).select("fetch_id", "fetched_at", "id_sample_lims", "body")


def valid_fetches(listing: DataFrame) -> DataFrame:
    """Fetches with a parsed ``objects`` array (possibly empty)."""
    return _parsed(listing, valid=True).drop("body")


def admitted(collection, data_object) -> Column:
    """Whether a listed object may enter the catalog: not under ``/no_cal/``, not a ``#0`` file."""
    c = F.col(collection) if isinstance(collection, str) else collection
    d = F.col(data_object) if isinstance(data_object, str) else data_object
    rejected = (F.coalesce(c.contains("/no_cal/"), F.lit(False))
                | F.coalesce(d.contains("#0."), F.lit(False))
                | F.coalesce(d.contains("#0_"), F.lit(False)))
    return ~rejected


def _unique_paths(objects: Column) -> Column:
    """The objects of one body with a repeated path kept once, the copy with the smaller size.

    Sorting inside the row and comparing neighbours keeps this a per-row expression: no shuffle. The sorted objects are
    bound to a lambda variable, so that they are sorted once and not again for each of them.
    """
    keyed = F.transform(objects, lambda o, i: F.struct(
        F.concat(o["collection"], F.lit("/"), o["data_object"]).alias("full_path"),
        as_int(o["size"]).isNull().alias("no_size"),
        as_int(o["size"]).alias("size"),
        i.alias("pos"),
        o.alias("obj"),
    ))

    def first_of_each(ordered: Column) -> Column:
        return F.filter(ordered, lambda x, i: (i == 0) | ~F.get(ordered, i - 1)["full_path"].eqNullSafe(x["full_path"]))

    return F.get(F.transform(F.array(F.sort_array(keyed)), first_of_each), F.lit(0))


def files_of(fetches: DataFrame) -> DataFrame:
    """One row per object of each parsed fetch (columns fetch_id, fetched_at, id_sample_lims, objects)."""
    return (
        fetches
        .select("fetch_id", "fetched_at", "id_sample_lims", F.explode(_unique_paths(F.col("objects"))).alias("o"))
        .select(
            "fetch_id", "fetched_at", "id_sample_lims",
            F.col("o.obj.collection").alias("collection"),
            F.col("o.obj.data_object").alias("data_object"),
            F.col("o.full_path").alias("full_path"),
            F.col("o.size").alias("size"),
            F.col("o.obj.avus").alias("avus"),
            F.coalesce(F.size("o.obj.avus"), F.lit(0)).alias("avu_count"),
            admitted("o.obj.collection", "o.obj.data_object").alias("admitted"),
        )
    )


def listed_files(listing: DataFrame) -> DataFrame:
    """One row per object of each valid fetch, a path repeated in one body kept once.

    Columns: fetch_id, fetched_at, id_sample_lims, collection, data_object, full_path, size (bigint),
    avus, avu_count and admitted.
    """
    return files_of(valid_fetches(listing))


def latest_fetches(listing: DataFrame) -> DataFrame:
    """Each sample's latest valid fetch (largest fetched_at, then fetch_id): id_sample_lims, fetch_id, fetched_at, objects.

    Each body is parsed once. The grouped ``max_by`` combines map-side, so a sample fetched many times costs one parsed
    fetch per task before the shuffle. On a stream the same aggregate keeps one fetch per sample as state.
    """
    order = F.struct("fetched_at", "fetch_id")
    return (valid_fetches(listing).groupBy("id_sample_lims")
            .agg(F.max_by(F.struct("fetch_id", "fetched_at", "objects"), order).alias("f"))
            .select("id_sample_lims", "f.fetch_id", "f.fetched_at", "f.objects"))


def latest_listed_files(listing: DataFrame, admitted_only: bool = True) -> DataFrame:
    """The files of each sample's latest valid fetch; only admitted ones unless told otherwise."""
    files = files_of(latest_fetches(listing))
    return files.where(F.col("admitted")) if admitted_only else files


# A file's attributes as sorted distinct (attribute, value) pairs, and the differences between two such files.
_PAIRS = "array_sort(array_distinct(filter(avus, a -> a.attribute is not null and a.value is not null)))"
_JOINED = ("if(exists({side}.pairs, p -> p.attribute = name), "
           "array_join(transform(filter({side}.pairs, p -> p.attribute = name), p -> p.value), ','), null)")
_DIFFERENCES = f"""
case when earlier is null then array(named_struct('change', 'appeared', 'attribute', string(null), 'old_value', string(null), 'new_value', string(null)))
     when later is null then array(named_struct('change', 'vanished', 'attribute', string(null), 'old_value', string(null), 'new_value', string(null)))
     else concat(
       filter(array(named_struct('change', 'resized', 'attribute', string(null), 'old_value', string(earlier.size), 'new_value', string(later.size))),
              d -> not d.old_value <=> d.new_value),
       transform(array_distinct(transform(concat(array_except(earlier.pairs, later.pairs), array_except(later.pairs, earlier.pairs)), p -> p.attribute)),
                 name -> named_struct('change', 'changed', 'attribute', name, 'old_value', {_JOINED.format(side="earlier")},
                                      'new_value', {_JOINED.format(side="later")})))
end"""


def fetch_changes(listing: DataFrame) -> DataFrame:
    """What each valid fetch of a sample changed against the sample's previous one; a first fetch changes nothing.

    One row per difference: a path that ``appeared`` or ``vanished``, was ``resized``, or has an attribute whose set of
    values ``changed``. Only fetch ids are ordered per sample; files meet by fetch and path, so a sample
    that is fetched very often does not end up in one task.
    """
    in_order = Window.partitionBy("id_sample_lims").orderBy("fetched_at", "fetch_id")
    order = valid_fetches(listing).select("fetch_id", F.lag("fetch_id").over(in_order).alias("before"), F.lead("fetch_id").over(in_order).alias("after"))
    files = (listed_files(listing).where(F.col("full_path").isNotNull())
             .select("fetch_id", "id_sample_lims", "full_path", F.struct("size", F.expr(_PAIRS).alias("pairs")).alias("file")).join(order, "fetch_id"))
    later = files.where("before is not null").select("fetch_id", "id_sample_lims", "full_path", F.col("file").alias("later"))
    earlier = files.where("after is not null").select(F.col("after").alias("fetch_id"), "id_sample_lims", "full_path", F.col("file").alias("earlier"))
    both = (later.unionByName(earlier, allowMissingColumns=True).groupBy("fetch_id", "id_sample_lims", "full_path")
            .agg(F.max("later").alias("later"), F.max("earlier").alias("earlier")))
    return both.select("fetch_id", "id_sample_lims", "full_path", F.inline(F.expr(_DIFFERENCES)))


def file_avus(files: DataFrame) -> DataFrame:
    """One row per AVU of each listed file (repeats kept): the file columns plus attribute and value."""
    return (files.select("*", F.explode("avus").alias("avu"))
            .drop("avus")
            .withColumn("attribute", F.col("avu.attribute"))
            .withColumn("value", F.col("avu.value"))
            .drop("avu"))


def avu_value(avus, attribute: str, how: str = "min") -> Column:
    """The smallest (or any) value of one attribute among a file's AVUs, computed inside the row."""
    a = F.col(avus) if isinstance(avus, str) else avus
    vals = F.transform(F.filter(a, lambda x: x["attribute"] == attribute), lambda x: x["value"])
    return F.array_min(vals) if how == "min" else F.get(vals, 0)
