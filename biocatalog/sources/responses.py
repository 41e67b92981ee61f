"""Saved lookups of the metadata service: triage and decoding.

A saved response is one row ``(case, entity, anchor_type, anchor, attempt,
fetched_at, body)``. Its body is parsed once, into a variant value: any JSON is
readable there, so a member of an unexpected type costs no other member.
:func:`decode_elements` turns the bodies of all entities into narrow typed rows,
one per listed element; every later step reads those.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType

from biocatalog import schemas

LOOKUP_KEY = ["entity", "anchor_type", "anchor"]
RESPONSE_KEY = ["case", "entity", "anchor_type", "anchor", "attempt", "fetched_at"]
FATAL_ERROR = "Unauthorized query."

# A body is parsed as the first item of a list whose second item marks its end,
# because the parser alone accepts any text after a complete value.
_END = "end of body"
_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def reported_time(name: str) -> Column:
    """A fetch time as the stream's report gives it: saved responses store
    wall-clock time without a zone, which is read in the session's zone."""
    return F.col(name).cast("timestamp").alias(name)


def _status(is_object: Column, has_errors: Column, errors: Column) -> Column:
    fatal = (F.size(errors) == 1) & (F.get(errors, F.lit(0)) == FATAL_ERROR)
    return (
        F.when(~F.coalesce(is_object, F.lit(False)), F.lit("retry"))
        .when(~has_errors, F.lit("ok"))
        .when(F.coalesce(fatal, F.lit(False)), F.lit("fatal"))
        .otherwise(F.lit("retry"))
    )


def _judged_variant(items: Column, element: DataType | None) -> Column:
    """Status and elements of a body parsed as a variant."""
    kind = element.simpleString() if element else "boolean"
    complete = (F.try_variant_get(items, "$[1]", "string") == _END) & F.try_variant_get(items, "$[2]", "variant").isNull()
    is_object = complete & F.ltrim("body", F.lit(" \t\r\n")).startswith("{")
    has_errors = F.try_variant_get(items, "$[0].errors", "variant").isNotNull()
    status = _status(is_object, has_errors, F.try_variant_get(items, "$[0].errors", "array<string>"))
    listed = F.try_variant_get(items, F.concat(F.lit("$[0].data['"), "entity", F.lit("']")), f"array<{kind}>")
    return F.struct(status.alias("status"), F.when(status == "ok", listed).alias("elements"))


def _judged_text(element: DataType | None) -> Column:
    """The same for the few bodies that no variant can hold: those of over 128 MB
    and those that name a member twice. Members are split as text."""
    text = F.concat(F.lit("["), "body", F.lit(f',{{"{_END}":""}}]'))
    items = F.from_json(text, "array<map<string,string>>", _STRICT_JSON)
    members = F.get(items, F.lit(0))
    is_object = members.isNotNull() & (F.size(items) == 2) & F.map_contains_key(F.get(items, F.lit(1)), _END)
    status = _status(is_object, F.map_contains_key(members, "errors"), F.from_json(members["errors"], "array<string>"))
    listed = F.from_json(members["data"], "map<string,string>")[F.col("entity")]
    if element is None:
        listed = F.transform(F.from_json(listed, "array<string>"), lambda e: F.lit(None).cast("boolean"))
    else:
        listed = F.from_json(listed, ArrayType(element))
    return F.struct(status.alias("status"), F.when(status == "ok", listed).alias("elements"))


def judged(responses: DataFrame, element: DataType | None = None) -> DataFrame:
    """``responses`` with the column ``judged``: a ``status`` and, for ok
    responses, the ``elements`` listed in ``data.<entity>`` (null if there is no
    such list), read as ``element``; without it only their number counts.

    `ok`: the whole body is one JSON object without an `errors` member; `fatal`:
    its only error is `Unauthorized query.`; `retry`: anything else, such as HTML,
    cut-off JSON, or JSON followed by other text."""
    items = F.try_parse_json(F.concat(F.lit("["), "body", F.lit(f',"{_END}"]')))
    rows = responses.withColumn("_items", items)
    found = F.when(F.col("_items").isNotNull(), _judged_variant(F.col("_items"), element)).otherwise(_judged_text(element))
    return rows.withColumn("judged", found).drop("_items")


def triage_responses(responses: DataFrame) -> DataFrame:
    """Every distinct saved response with its status and, for ok responses,
    the number of elements in ``data.<entity>``. Fetch times stay as stored,
    whatever the session's time zone.

    Copies are recognised by the key columns plus a digest of the body, so
    de-duplication shuffles 16 bytes per body instead of the body itself.
    """
    rows = judged(responses.select(*RESPONSE_KEY, "body", F.md5("body").alias("_digest")))
    n_elements = F.size("judged.elements")
    return (
        rows.select(*RESPONSE_KEY, "_digest", "judged.status", F.when(n_elements >= 0, n_elements).alias("n_elements"))
        .dropDuplicates([*RESPONSE_KEY, "_digest"])
        .drop("_digest")
    )


def decode_elements(responses: DataFrame) -> DataFrame:
    """``(entity, anchor_type, case, anchor, e)``: one row per element of
    ``data.<entity>`` of every ok response, all entities in one pass. ``e`` has
    the fields of every entity; those of others are null. A filter on the entity
    reaches the scan."""
    rows = judged(responses.select("entity", "anchor_type", "case", "anchor", "body"), schemas.LOOKUP_ELEMENT)
    rows = rows.select("entity", "anchor_type", "case", "anchor", F.explode(F.filter("judged.elements", lambda e: e.isNotNull())).alias("e"))
    return rows


def store_elements(responses: DataFrame, path: str) -> DataFrame:
    """:func:`decode_elements`, written by entity and read back. Each body is
    read and parsed once, however many steps follow, and no body is copied."""
    decoded = decode_elements(responses)
    decoded.write.partitionBy("entity").parquet(path)
    return responses.sparkSession.read.schema(decoded.schema).parquet(path).select(*decoded.columns)


def elements_of(elements: DataFrame, entity: str, anchor_type: str | None = None) -> DataFrame:
    """``(case, anchor, e)``: the decoded elements of one entity (optionally only
    those looked up by one type of anchor)."""
    rows = elements.filter(F.col("entity") == entity)
    if anchor_type is not None:
        rows = rows.filter(F.col("anchor_type") == anchor_type)
    return rows.select("case", "anchor", "e")


def _annotation_text(annotations: Column) -> Column:
    notes = F.array_sort(F.array_distinct(F.filter(F.transform(annotations, lambda a: a["notes"]), lambda n: n.isNotNull())))
    return F.when(F.size(notes) > 0, F.array_join(notes, ";"))


_ALIQUOT_FIELDS = "struct<submitter_id:string,id:string,analyte_type:string,annotations:array<struct<notes:string>>>"


def _aliquot_struct(aliquot: Column, analyte_type: Column) -> Column:
    return F.struct(
        aliquot["submitter_id"].alias("submitter_id"),
        aliquot["id"].alias("id"),
        analyte_type.alias("analyte_type"),
        aliquot["annotations"].alias("annotations"),
    )


def _or_empty(array: Column) -> Column:
    return F.coalesce(array, F.array().cast(f"array<{_ALIQUOT_FIELDS}>"))


def direct_aliquots(sample: Column) -> Column:
    """Aliquots hung directly under a sample; each carries its analyte type."""
    return _or_empty(F.transform(sample["aliquots"], lambda a: _aliquot_struct(a, a["analyte_type"])))


def portion_aliquots(sample: Column) -> Column:
    """Aliquots under a sample's portions and analytes; the analyte carries the type."""
    def of_analyte(an: Column) -> Column:
        return _or_empty(F.transform(an["aliquots"], lambda a: _aliquot_struct(a, an["analyte_type"])))

    def of_portion(p: Column) -> Column:
        return _or_empty(F.flatten(F.transform(p["analytes"], of_analyte)))

    return _or_empty(F.flatten(F.transform(sample["portions"], of_portion)))


def _aliquot_rows(samples: DataFrame, aliquots_of: Column) -> DataFrame:
    rows = samples.select("anchor", "e", F.explode(aliquots_of).alias("a"))
    return rows.select(
        F.col("anchor").alias("case"),
        F.col("e.submitter_id").alias("sample_submitter_id"),
        F.col("e.id").alias("sample_id"),
        F.coalesce(F.col("e.sample_type"), F.lit("unknown")).alias("sample_type"),
        F.col("e.preservation_method").alias("preservation_method"),
        F.col("a.submitter_id").alias("aliquot_submitter_id"),
        F.col("a.id").alias("aliquot_id"),
        F.col("a.analyte_type").alias("analyte_type"),
        _annotation_text(F.col("a.annotations")).alias("aliquot_annotation"),
    ).distinct()


def flatten_direct_aliquots(elements: DataFrame) -> DataFrame:
    """Direct layout: one row per (sample, aliquot) of sample lookups
    anchored on a case; samples without aliquots give none."""
    samples = elements_of(elements, "sample", "case")
    return _aliquot_rows(samples, direct_aliquots(F.col("e")))


def flatten_portion_aliquots(elements: DataFrame) -> DataFrame:
    """Portion layout: one row per aliquot reached through a sample's portions
    and analytes."""
    samples = elements_of(elements, "sample", "case")
    return _aliquot_rows(samples, portion_aliquots(F.col("e")))


def decode_aliquots(elements: DataFrame) -> DataFrame:
    """Both layouts at once: the direct and
    portion aliquots of a sample are exploded together (distinct union)."""
    samples = elements_of(elements, "sample", "case")
    return _aliquot_rows(samples, F.concat(direct_aliquots(F.col("e")), portion_aliquots(F.col("e"))))


def decode_read_groups(elements: DataFrame) -> DataFrame:
    """Read groups from lookups anchored on an aliquot name."""
    rows = elements_of(elements, "read_group", "aliquot")
    return rows.select(
        "case",
        F.col("anchor").alias("aliquot_submitter_id"),
        F.col("e.submitter_id").alias("read_group_submitter_id"),
        F.col("e.library_strategy").alias("library_strategy"),
        F.col("e.experiment_name").alias("experiment_name"),
        F.col("e.target_capture_kit_target_region").alias("target_capture_kit_target_region"),
    ).distinct()


def reads_elements(elements: DataFrame, entity: str) -> DataFrame:
    """``(anchor, file columns...)`` of ok submitted/harmonized read lookups."""
    rows = elements_of(elements, entity)
    return rows.select(
        "anchor",
        F.col("e.experimental_strategy").alias("experimental_strategy"),
        F.col("e.data_format").alias("data_format"),
        F.col("e.file_name").alias("file_name"),
        F.col("e.file_size").try_cast("bigint").alias("file_size"),
        F.col("e.id").alias("uuid"),
        F.col("e.md5sum").alias("md5sum"),
        F.col("e.state").alias("state"),
    )


def methylation_elements(elements: DataFrame) -> DataFrame:
    rows = elements_of(elements, "raw_methylation_array", "aliquot")
    return rows.select(
        "case",
        F.col("anchor").alias("aliquot_submitter_id"),
        F.lit("NA").alias("alignment"),
        F.col("e.submitter_id").alias("submitter_id"),
        F.col("e.id").alias("uuid"),
        F.col("e.channel").alias("channel"),
        F.col("e.file_name").alias("file_name"),
        F.col("e.file_size").try_cast("bigint").alias("file_size"),
        F.col("e.data_format").alias("data_format"),
        F.col("e.experimental_strategy").alias("experimental_strategy"),
        F.col("e.md5sum").alias("md5sum"),
        F.col("e.state").alias("state"),
    )


def demographic_elements(elements: DataFrame) -> DataFrame:
    rows = elements_of(elements, "demographic", "case")
    return rows.select(
        F.col("anchor").alias("case"),
        F.col("e.ethnicity").alias("ethnicity"),
        F.col("e.gender").alias("gender"),
        F.col("e.race").alias("race"),
        F.col("e.days_to_birth").try_cast("int").alias("days_to_birth"),
    )
