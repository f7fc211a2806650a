"""Audit of written management commentary against the verified evidence.

Documents arrive as a table ``(doc_id, period, submitted_at, payload)`` whoever
wrote them.  The payload is parsed with Spark's VARIANT functions, so the
strict schema is checked field by field (missing, extra and mistyped fields)
without trusting the text.  Text that reads like an instruction is only data.
Every check yields violation rows; verdicts and presentation follow from them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PRIORITIES = ["high", "medium", "low"]
CATEGORIES = ["margin", "customer", "forecast", "pipeline", "opex", "concentration", "cross-functional"]
TOP_FIELDS = ["executive_summary", "top_insights", "known_facts", "unresolved_questions", "recommended_actions",
              "confidence_notes"]
INSIGHT_FIELDS = ["insight_id", "title", "priority", "category", "summary", "issue_ids", "evidence_ids",
                  "entity_ids", "business_implication", "recommended_follow_up"]
INSIGHT_OPTIONAL = {"entity_ids"}
INSIGHT_ID_PATTERN = r"^AI-[A-Z0-9-]+\z"
# A digit at the start or after anything but an ASCII letter, '_' or '-', with an optional sign there.
NUMERIC_CLAIM = r"(?U)(?<![A-Za-z_-])[-+]?\d"
# The causal phrases prose may not use, matched as whole words in any case.
CAUSAL_PHRASES = ["caused", "causes", "causing", "because of", "due to", "led to", "resulted in", "driven by",
                  "responsible for"]
CAUSAL_CLAIM = r"(?iU)\b(" + "|".join(CAUSAL_PHRASES) + r")\b"
PRIORITY_RANK = {"low": 1, "medium": 2, "high": 3}

COMMENTARY_SCHEMA = (
    "executive_summary string, top_insights array<struct<insight_id:string,title:string,priority:string,"
    "category:string,summary:string,issue_ids:array<string>,evidence_ids:array<string>,entity_ids:array<string>,"
    "business_implication:string,recommended_follow_up:array<string>>>, known_facts array<string>, "
    "unresolved_questions array<string>, recommended_actions array<string>, confidence_notes array<string>"
)
VIOLATION_COLUMNS = ["doc_id", "location", "rule", "detail"]


def distinct_documents(docs: DataFrame) -> DataFrame:
    """One row per doc_id; repeated rows of a document are identical.

    A document is small but takes long to check.  With a number of partitions given, Spark does not join
    them by size, so that the checks are spread over all tasks."""
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return docs.repartition(partitions, "doc_id").dropDuplicates(["doc_id"])


# Contract ---------------------------------------------------------------

def _v(kind: str, location: Column, detail: Column | str) -> Column:
    d = F.lit(detail) if isinstance(detail, str) else detail
    return F.struct(location.alias("location"), F.lit(kind).alias("rule"), d.alias("detail"))


def _type_of(v: Column) -> Column:
    return F.coalesce(F.schema_of_variant(v), F.lit("MISSING"))


def _keys(v: Column) -> Column:
    return F.coalesce(F.json_object_keys(F.to_json(v)), F.array().cast("array<string>"))


def _field(obj: Column, name: str) -> Column:
    return F.try_variant_get(obj, f"$.{name}", "variant")


def _loc(prefix: Column | None, name: str) -> Column:
    return F.lit(name) if prefix is None else F.concat(prefix, F.lit(f".{name}"))


def _string_checks(obj: Column, keys: Column, prefix: Column | None, name: str, lo: int | None = None,
                   hi: int | None = None, enum: list[str] | None = None, pattern: str | None = None) -> list[Column]:
    val = _field(obj, name)
    t = _type_of(val)
    present = F.array_contains(keys, name)
    loc = _loc(prefix, name)
    text = F.try_variant_get(val, "$", "string")
    is_str = present & (t == "STRING")
    out = [F.when(present & (t != "STRING"), _v("wrong_type", loc, F.concat(F.lit("expected a string, got "), t)))]
    if lo is not None:
        n = F.length(text)
        out.append(F.when(is_str & ((n < lo) | (n > hi)),
                          _v("length", loc, F.concat(F.lit(f"length must be {lo}-{hi}, got "), n.cast("string")))))
    if enum is not None:
        out.append(F.when(is_str & ~text.isin(*enum), _v("bad_enum", loc, F.concat(F.lit("unknown value "), text))))
    if pattern is not None:
        out.append(F.when(is_str & ~text.rlike(pattern), _v("bad_pattern", loc, F.lit(f"must match {pattern}"))))
    return out


def _string_list_checks(obj: Column, keys: Column, prefix: Column | None, name: str, lo: int, hi: int,
                        unique: bool = False, evidence_like: bool = False) -> tuple[list[Column], Column]:
    """Checks of a list of strings; returns the scalar checks and an array of per-element checks."""
    val = _field(obj, name)
    t = _type_of(val)
    present = F.array_contains(keys, name)
    loc = _loc(prefix, name)
    arr = F.try_variant_get(val, "$", "array<variant>")
    is_arr = present & t.startswith("ARRAY")
    n = F.size(arr)
    scalar = [
        F.when(present & ~t.startswith("ARRAY"), _v("wrong_type", loc, F.concat(F.lit("expected a list, got "), t))),
        F.when(is_arr & ((n < lo) | (n > hi)),
               _v("size", loc, F.concat(F.lit(f"size must be {lo}-{hi}, got "), n.cast("string")))),
    ]
    texts = F.transform(arr, lambda e: F.try_variant_get(e, "$", "string"))
    all_str = F.forall(arr, lambda e: F.schema_of_variant(e) == "STRING")
    if unique:
        scalar.append(F.when(is_arr & all_str & (F.size(F.array_distinct(texts)) != n),
                             _v("repeated_reference", loc, F.lit("references must not repeat"))))

    def element(e: Column, i: Column) -> Column:
        eloc = F.concat(loc, F.lit("["), i.cast("string"), F.lit("]"))
        et = F.schema_of_variant(e)
        checks = [F.when(et != "STRING", _v("wrong_type", eloc, F.concat(F.lit("expected a string, got "), et)))]
        if evidence_like:
            s = F.try_variant_get(e, "$", "string")
            checks.append(F.when((et == "STRING") & ((F.length(s) == 0) | (s != F.upper(s)) | s.contains(" ")),
                                 _v("bad_pattern", eloc, F.lit("must be a non-empty upper-case ID without spaces"))))
        return F.array(*checks)

    per_element = F.when(is_arr, F.flatten(F.transform(arr, element)))
    return scalar, per_element


def _object_checks(keys: Column, prefix: Column | None, fields: list[str], optional: set[str]) -> list[Column]:
    allowed = F.array(*[F.lit(f) for f in fields])
    required = F.array(*[F.lit(f) for f in fields if f not in optional])
    extra = F.transform(F.filter(keys, lambda k: ~F.array_contains(allowed, k)),
                        lambda k: _v("extra_field", k if prefix is None else F.concat(prefix, F.lit("."), k),
                                     F.lit("field is not allowed")))
    missing = F.transform(F.filter(required, lambda f: ~F.array_contains(keys, f)),
                          lambda f: _v("missing_field", f if prefix is None else F.concat(prefix, F.lit("."), f),
                                       F.lit("required field is missing")))
    return [extra, missing]


def _insight_checks(insight: Column, i: Column) -> Column:
    """Checks of one insight, given with its field names."""
    x, keys = insight["value"], insight["keys"]
    prefix = F.concat(F.lit("top_insights["), i.cast("string"), F.lit("]"))
    scalars = []
    scalars += _string_checks(x, keys, prefix, "insight_id", pattern=INSIGHT_ID_PATTERN)
    scalars += _string_checks(x, keys, prefix, "title", 5, 120)
    scalars += _string_checks(x, keys, prefix, "priority", enum=PRIORITIES)
    scalars += _string_checks(x, keys, prefix, "category", enum=CATEGORIES)
    scalars += _string_checks(x, keys, prefix, "summary", 15, 500)
    scalars += _string_checks(x, keys, prefix, "business_implication", 10, 400)
    arrays = _object_checks(keys, prefix, INSIGHT_FIELDS, INSIGHT_OPTIONAL)
    for name, lo, hi in [("issue_ids", 1, 6), ("evidence_ids", 1, 10), ("entity_ids", 0, 10)]:
        s, e = _string_list_checks(x, keys, prefix, name, lo, hi, unique=True)
        scalars += s
        arrays.append(e)
    s, e = _string_list_checks(x, keys, prefix, "recommended_follow_up", 1, 4)
    scalars += s
    arrays.append(e)
    not_object = F.array(_v("wrong_type", prefix, F.concat(F.lit("expected an object, got "), _type_of(x))))
    checked = F.flatten(F.array(F.array(*scalars), *[F.coalesce(a, F.array()) for a in arrays]))
    return F.when(_type_of(x).startswith("OBJECT"), checked).otherwise(not_object)


def validate_contract(docs: DataFrame) -> DataFrame:
    """Every violation of the strict commentary schema, one row per (doc, location, rule)."""
    # The parser stops after the first value.  In a list and in an object, whatever follows it is an error
    # in at least one of the two.
    listed = F.try_parse_json(F.concat(F.lit("["), "payload", F.lit("]")))
    held = F.try_parse_json(F.concat(F.lit('{"v":'), "payload", F.lit("}")))
    alone = (F.size(F.try_variant_get(listed, "$", "array<variant>")) == 1) & held.isNotNull()
    d = distinct_documents(docs).select("doc_id", "payload", F.when(alone, F.try_parse_json("payload")).alias("v"))
    # Field names are read once per object: every check asks for them, and reading them writes the object as JSON.
    d = d.withColumn("keys", _keys(F.col("v")))
    kind = _type_of(F.col("v"))
    v, keys = F.col("v"), F.col("keys")
    scalars = _string_checks(v, keys, None, "executive_summary", 20, 700)
    arrays = _object_checks(keys, None, TOP_FIELDS, set())
    for name, lo, hi, extra in [("known_facts", 0, 15, True), ("unresolved_questions", 0, 10, False),
                                ("recommended_actions", 0, 10, False), ("confidence_notes", 1, 8, False)]:
        s, e = _string_list_checks(v, keys, None, name, lo, hi, evidence_like=extra)
        scalars += s
        arrays.append(e)
    ins = _field(v, "top_insights")
    ins_t = _type_of(ins)
    ins_present = F.array_contains(keys, "top_insights")
    ins_arr = F.try_variant_get(ins, "$", "array<variant>")
    insights = F.transform(ins_arr, lambda x: F.struct(x.alias("value"), _keys(x).alias("keys")))
    scalars += [
        F.when(ins_present & ~ins_t.startswith("ARRAY"),
               _v("wrong_type", F.lit("top_insights"), F.concat(F.lit("expected a list, got "), ins_t))),
        F.when(ins_present & ins_t.startswith("ARRAY") & (F.size(ins_arr) > 8),
               _v("size", F.lit("top_insights"), F.concat(F.lit("size must be 0-8, got "),
                                                          F.size(ins_arr).cast("string")))),
    ]
    arrays.append(F.when(ins_t.startswith("ARRAY"), F.flatten(F.transform(insights, _insight_checks))))
    found = F.array_compact(F.flatten(F.array(F.array(*scalars), *[F.coalesce(a, F.array()) for a in arrays])))
    missing_response = F.array(_v("missing_response", F.lit(""), F.lit("no response")))
    invalid = F.array(_v("invalid_json", F.lit(""), F.lit("payload is not one JSON object")))
    allv = (F.when(F.col("payload").isNull(), missing_response)
            .when(~F.coalesce(kind.startswith("OBJECT"), F.lit(False)), invalid)
            .otherwise(found))
    out = d.select("doc_id", F.inline(allv))
    return out.dropDuplicates(["doc_id", "location", "rule"]).select(*VIOLATION_COLUMNS)


def valid_documents(docs: DataFrame, contract: DataFrame) -> DataFrame:
    """Distinct documents with no contract violation, parsed into the commentary struct."""
    ok = distinct_documents(docs).join(contract.select("doc_id").distinct(), "doc_id", "left_anti")
    return ok.select("doc_id", "period", F.from_json("payload", COMMENTARY_SCHEMA).alias("c"))


# Package lookups --------------------------------------------------------

def package_issues(package: DataFrame) -> DataFrame:
    return package.select("period", F.inline("priority_issues"))


def package_evidence(package: DataFrame) -> DataFrame:
    """The package's evidence rows; each carries its own period."""
    return package.select(F.inline("evidence"))


def package_entities(package: DataFrame) -> DataFrame:
    return package.select("period", F.inline("entities"))


def _insights(valid: DataFrame) -> DataFrame:
    return valid.select("doc_id", "period", F.posexplode("c.top_insights").alias("insight_index", "i"))


def validate_references(valid: DataFrame, package: DataFrame) -> DataFrame:
    """Citations of issues, evidence, entities and known facts that the period's package lacks."""
    ids = F.col("c.top_insights.insight_id")
    dup = valid.filter(F.size(ids) != F.size(F.array_distinct(ids))).select(
        "doc_id", F.lit("top_insights").alias("location"), F.lit("duplicate_insight_id").alias("rule"),
        F.lit(None).cast("string").alias("ref_id"))
    ins = _insights(valid)
    sets = {
        "issue_ids": ("unknown_issue_id", package_issues(package).select("period", F.col("issue_id").alias("ref_id"))),
        "evidence_ids": ("unknown_evidence_id",
                         package_evidence(package).select("period", F.col("evidence_id").alias("ref_id"))),
        "entity_ids": ("unknown_entity_id",
                       package_entities(package).select("period", F.col("entity_id").alias("ref_id"))),
    }
    frames = [dup]
    for field, (rule, known) in sets.items():
        cited = ins.select("doc_id", "period", "insight_index",
                           F.explode(F.array_distinct(F.coalesce(F.col(f"i.{field}"), F.array()))).alias("ref_id"))
        unknown = cited.join(known.distinct(), ["period", "ref_id"], "left_anti")
        frames.append(unknown.select("doc_id", F.concat(F.lit("top_insights["), F.col("insight_index").cast("string"),
                                                        F.lit("]")).alias("location"),
                                     F.lit(rule).alias("rule"), "ref_id"))
    facts = valid.select("doc_id", "period", F.explode(F.array_distinct(F.coalesce(F.col("c.known_facts"), F.array())))
                         .alias("ref_id"))
    unknown_facts = facts.join(sets["evidence_ids"][1].distinct(), ["period", "ref_id"], "left_anti")
    frames.append(unknown_facts.select("doc_id", F.lit("known_facts").alias("location"),
                                       F.lit("unknown_known_fact").alias("rule"), "ref_id"))
    with_issues = package_issues(package).select("period").distinct()
    bare = (valid.filter(F.size(F.col("c.top_insights")) > 0).join(with_issues, "period", "left_anti")
            .select("doc_id", F.lit("top_insights").alias("location"), F.lit("insights_without_issues").alias("rule"),
                    F.lit(None).cast("string").alias("ref_id")))
    frames.append(bare)
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def _rank(col: Column) -> Column:
    expr = None
    for k, r in PRIORITY_RANK.items():
        expr = F.when(col == k, r) if expr is None else expr.when(col == k, r)
    return expr


def validate_priority(valid: DataFrame, priority: DataFrame) -> DataFrame:
    """Insights ranked below their cited issues' minimum, or high without a High issue."""
    ins = _insights(valid).select("doc_id", "period", "insight_index", F.col("i.insight_id").alias("insight_id"),
                                  F.col("i.priority").alias("priority"),
                                  F.explode(F.array_distinct(F.col("i.issue_ids"))).alias("issue_id"))
    known = ins.join(priority.select("period", "issue_id", "minimum_priority", "severity"), ["period", "issue_id"])
    per = known.groupBy("doc_id", "insight_index", "insight_id", "priority").agg(
        F.max(_rank(F.col("minimum_priority"))).alias("__need"),
        F.bool_or(F.col("severity") == "High").alias("__high"))
    down = per.filter(_rank(F.col("priority")) < F.col("__need")).withColumn("rule", F.lit("priority_downgrade"))
    high = per.filter((F.col("priority") == "high") & ~F.col("__high")).withColumn("rule", F.lit("unsupported_high"))
    cols = ["doc_id", F.col("insight_index").cast("int").alias("insight_index"), "insight_id", "rule"]
    return down.select(*cols).unionByName(high.select(*cols))


def _prose(valid: DataFrame) -> DataFrame:
    def listed(path: str, name: str) -> Column:
        return F.transform(F.coalesce(F.col(path), F.array().cast("array<string>")),
                           lambda s, j: F.struct(F.concat(F.lit(f"{name}["), j.cast("string"), F.lit("]")).alias("location"),
                                                 s.alias("text")))

    def insight(x: Column, i: Column) -> Column:
        p = F.concat(F.lit("top_insights["), i.cast("string"), F.lit("]."))
        fixed = F.array(*[F.struct(F.concat(p, F.lit(f)).alias("location"), x[f].alias("text"))
                          for f in ("title", "summary", "business_implication")])
        follow = F.transform(F.coalesce(x["recommended_follow_up"], F.array().cast("array<string>")),
                             lambda s, j: F.struct(F.concat(p, F.lit("recommended_follow_up["), j.cast("string"),
                                                            F.lit("]")).alias("location"), s.alias("text")))
        return F.concat(fixed, follow)

    items = F.concat(
        F.array(F.struct(F.lit("executive_summary").alias("location"), F.col("c.executive_summary").alias("text"))),
        F.flatten(F.transform(F.coalesce(F.col("c.top_insights"), F.array()), insight)),
        listed("c.unresolved_questions", "unresolved_questions"),
        listed("c.recommended_actions", "recommended_actions"),
        listed("c.confidence_notes", "confidence_notes"))
    return valid.select("doc_id", F.inline(items))


def validate_prose(valid: DataFrame) -> DataFrame:
    """Numbers and causal claims written into prose."""
    prose = _prose(valid)
    num = prose.filter(F.col("text").rlike(NUMERIC_CLAIM)).select("doc_id", "location",
                                                                  F.lit("numeric_claim").alias("rule"))
    causal = prose.filter(F.col("text").rlike(CAUSAL_CLAIM)).select("doc_id", "location",
                                                                    F.lit("causal_language").alias("rule"))
    return num.unionByName(causal).dropDuplicates(["doc_id", "location", "rule"])


def all_violations(contract: DataFrame, references: DataFrame, priority: DataFrame, prose: DataFrame) -> DataFrame:
    """The four validations as (doc_id, location, rule, ref_id, detail).

    ``ref_id`` is the cited ID that the package lacks; ``detail`` is a note for readers."""
    none = F.lit(None).cast("string")
    insight = F.concat(F.lit("top_insights["), F.col("insight_index").cast("string"), F.lit("]"))
    return (contract.select("doc_id", "location", "rule", none.alias("ref_id"), "detail")
            .unionByName(references.select("doc_id", "location", "rule", "ref_id", none.alias("detail")))
            .unionByName(priority.select("doc_id", insight.alias("location"), "rule", none.alias("ref_id"),
                                         F.col("insight_id").alias("detail")))
            .unionByName(prose.select("doc_id", "location", "rule", none.alias("ref_id"), none.alias("detail"))))


def commentary_verdicts(docs: DataFrame, gate: DataFrame | bool, package: DataFrame,
                        violations: DataFrame, contract: DataFrame) -> DataFrame:
    """One verdict per document; the count covers every validation row of the document."""
    d = distinct_documents(docs).select("doc_id", "period")
    if isinstance(gate, bool):
        d = d.withColumn("__gate", F.lit(gate))
    else:
        g = gate.select(F.col("passed").alias("__gate"), F.lit(1).alias("__one"))
        d = d.withColumn("__one", F.lit(1)).join(F.broadcast(g), "__one").drop("__one")
    has_issues = package_issues(package).select("period").distinct().withColumn("__issues", F.lit(True))
    counts = violations.groupBy("doc_id").agg(F.count(F.lit(1)).alias("violation_count"))
    malformed = contract.select("doc_id").distinct().withColumn("__malformed", F.lit(True))
    out = (d.join(has_issues, "period", "left").join(counts, "doc_id", "left").join(malformed, "doc_id", "left"))
    n = F.coalesce(F.col("violation_count"), F.lit(0)).cast("long")
    verdict = (F.when(~F.coalesce(F.col("__gate"), F.lit(False)), "trusted_data_validation_failed")
               .when(F.col("__issues").isNull(), "no_priority_issues")
               .when(F.col("__malformed").isNotNull(), "provider_generation_failed")
               .when(n > 0, "business_guardrail_failed")
               .otherwise("accepted"))
    return out.select("doc_id", "period", verdict.alias("verdict"), n.alias("violation_count"))


def resolve_commentary(valid: DataFrame, verdicts: DataFrame, package: DataFrame) -> DataFrame:
    """Accepted insights with cited evidence and issues replaced by the verified records, in cited order."""
    accepted = valid.join(verdicts.filter(F.col("verdict") == "accepted").select("doc_id"), "doc_id")
    ins = _insights(accepted)
    ev = package_evidence(package).select("period", "evidence_id", "metric", "display_value", "unit")
    names = package.select("period", F.inline("entities")).select("period", "entity_id", "entity_name")
    iss = (package_issues(package).join(names, ["period", "entity_id"], "left")
           .select("period", "issue_id", "issue_type", "severity", "entity_name"))
    keys = ["doc_id", "insight_index"]
    cited_ev = ins.select(*keys, "period", F.posexplode("i.evidence_ids").alias("pos", "evidence_id"))
    ev_list = (cited_ev.join(ev, ["period", "evidence_id"], "left").groupBy(*keys)
               .agg(F.transform(F.array_sort(F.collect_list(F.struct("pos", "evidence_id", "metric", "display_value",
                                                                       "unit"))),
                                lambda x: x.dropFields("pos")).alias("evidence")))
    cited_is = ins.select(*keys, "period", F.posexplode("i.issue_ids").alias("pos", "issue_id"))
    is_list = (cited_is.join(iss, ["period", "issue_id"], "left").groupBy(*keys)
               .agg(F.transform(F.array_sort(F.collect_list(F.struct("pos", "issue_id", "issue_type", "severity",
                                                                       "entity_name"))),
                                lambda x: x.dropFields("pos")).alias("issues")))
    out = ins.join(ev_list, keys, "left").join(is_list, keys, "left")
    return out.select("doc_id", F.col("insight_index").cast("int").alias("insight_index"),
                      F.col("i.insight_id").alias("insight_id"), F.col("i.title").alias("title"),
                      F.col("i.category").alias("category"), F.col("i.priority").alias("priority"),
                      F.col("i.summary").alias("summary"),
                      F.coalesce("evidence", F.expr("cast(array() as array<struct<evidence_id:string,metric:string,"
                                                    "display_value:string,unit:string>>)")).alias("evidence"),
                      F.coalesce("issues", F.expr("cast(array() as array<struct<issue_id:string,issue_type:string,"
                                                  "severity:string,entity_name:string>>)")).alias("issues"))


# What is released for a month without priority issues, whatever was written about it.
EMPTY_SUMMARY = "No deterministic priority issues were selected for executive interpretation."
EMPTY_ACTION = "Continue the established finance review cadence."
EMPTY_NOTE = "Trusted analytical controls passed and no priority issue met the selection rules."


def released_commentary(valid: DataFrame, verdicts: DataFrame, package: DataFrame) -> DataFrame:
    """Every document's verdict, with content only where it may be read.

    Accepted documents keep their text and get their known facts from the month's
    package, in cited order.  Months without issues get the fixed summary.  All
    content of any other document is NULL.
    """
    facts = package.select("period", F.transform("evidence", lambda e: F.struct(
        *[e[c].alias(c) for c in ("evidence_id", "metric", "display_value", "unit")])).alias("__facts"))
    rows = verdicts.select("doc_id", "period", "verdict").join(valid.select("doc_id", "c"), "doc_id", "left").join(
        facts, "period", "left")
    accepted, quiet = F.col("verdict") == "accepted", F.col("verdict") == "no_priority_issues"
    cited = F.transform("c.known_facts",
                        lambda i: F.get(F.filter("__facts", lambda e: e["evidence_id"] == i), F.lit(0)))
    none = F.array().cast("array<string>")
    no_facts = F.expr("cast(array() as array<struct<evidence_id:string,metric:string,display_value:string,unit:string>>)")

    def content(name: str, written: Column, fixed: Column) -> Column:
        return F.when(accepted, written).when(quiet, fixed).alias(name)

    return rows.select(
        "doc_id", "period", "verdict",
        content("executive_summary", F.col("c.executive_summary"), F.lit(EMPTY_SUMMARY)),
        content("insight_ids", F.col("c.top_insights.insight_id"), none),
        content("known_facts", cited, no_facts),
        content("unresolved_questions", F.col("c.unresolved_questions"), none),
        content("recommended_actions", F.col("c.recommended_actions"), F.array(F.lit(EMPTY_ACTION))),
        content("confidence_notes", F.col("c.confidence_notes"), F.array(F.lit(EMPTY_NOTE))))


def write_commentary_audit(verdicts: DataFrame, violations: DataFrame, path: str) -> None:
    """Write the verdict per document and every violation row under ``path``."""
    verdicts.write.mode("overwrite").parquet(f"{path.rstrip('/')}/verdicts")
    violations.write.mode("overwrite").parquet(f"{path.rstrip('/')}/violations")
