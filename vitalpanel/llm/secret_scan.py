"""Finding secrets in texts: certain patterns, and weak parts linked when complementary ones stand close.

Certain findings are assignments to a secret's name, access identifiers and long hexadecimal strings.
A credential in several parts (an access identifier, a key and the endpoint they open) can have parts
that prove nothing alone: a bare random-looking string, a service address or a user's name. Those weak parts are
joined by interval with all parts in the same scope, a stretch of text, and reported only when one that
plays another role in a credential (identifier, secret or endpoint) is there too. A name and an address
alone open nothing and don't count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitalpanel.sources.staging import stage

ASSIGN = r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"(AKIA[A-Z0-9]{12,})"
HEX = r"([0-9a-f]{32,})"
#: A key as services issue them: 24 to 128 characters, mixing digits, capitals and small letters.
BARE_KEY = (r"((?<![A-Za-z0-9+/=_.-])(?=[A-Za-z0-9+/_-]{24})(?=[A-Za-z0-9+/_-]{0,127}[0-9])(?=[A-Za-z0-9+/_-]{0,127}[A-Z])"
            r"(?=[A-Za-z0-9+/_-]{0,127}[a-z])[A-Za-z0-9+/_-]{24,128}={0,2}(?![A-Za-z0-9+/=_-]|\.[A-Za-z0-9]))")
#: Addresses of storage and other cloud services, and of databases and queues.
ENDPOINT = (r"((?<![A-Za-z0-9.-])(?:(?:[a-z0-9-]{1,63}+\.){1,8}(?:(?:amazonaws|googleapis|azure|cloudflarestorage|digitaloceanspaces|backblazeb2"
            r"|wasabisys|aliyuncs)\.com|windows\.net)(?![A-Za-z0-9-])|(?:postgres|postgresql|mysql|mongodb|redis|amqp)://[A-Za-z0-9.-]{1,253}))")
IDENTIFIER = r"""((?=[ctakulCTAKUL])(?<![A-Za-z0-9])(?i:(?:client|tenant|account|key)_?id|user_?name|user|login)["']?\x20*[:=]\x20*["']?[A-Za-z0-9@._-]{3,128})"""
BASE_KINDS = ("assign", "access", "hex")
KIND_ORDER = {"assign": 0, "access": 1, "hex": 2, "linked_key": 3, "linked_endpoint": 4, "linked_identifier": 5}
#: What each kind is in a credential, in the order of ``KIND_ORDER``.
ROLES = ("secret", "identifier", "secret", "secret", "endpoint", "identifier")
SCOPE = 400


def find_all(text: Column, pattern: str, kind: str, value_group: int = 1, least: int = 1) -> Column:
    """Spans (start, kind order, end) of a pattern's leftmost matches whose value has ``least`` characters.

    Offsets count code points. The text between matches gives each match's start.
    """
    def spans() -> Column:
        parts = F.arrays_zip(
            F.split(text, pattern, -1).alias("gap"),
            F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("match"),
            F.regexp_extract_all(text, F.lit(pattern), F.lit(value_group)).alias("value"))
        none = F.array().cast("array<struct<start:int,rank:int,end:int,value:int>>")
        found = F.aggregate(parts, F.struct(F.lit(0).alias("at"), none.alias("spans")), lambda done, part: F.struct(
            (done["at"] + F.length(part["gap"]) + F.coalesce(F.length(part["match"]), F.lit(0))).alias("at"),
            F.when(part["match"].isNull(), done["spans"]).otherwise(F.concat(done["spans"], F.array(F.struct(
                (done["at"] + F.length(part["gap"])).alias("start"), F.lit(KIND_ORDER[kind]).alias("rank"),
                (done["at"] + F.length(part["gap"]) + F.length(part["match"])).alias("end"),
                F.length(part["value"]).alias("value"))))).alias("spans")))["spans"]
        kept = F.filter(found, lambda s: s["value"] >= least)
        return F.transform(kept, lambda s: F.struct(s["start"].alias("start"), s["rank"].alias("rank"), s["end"].alias("end")))

    empty = F.array().cast("array<struct<start:int,rank:int,end:int>>")
    return F.when(text.rlike(pattern), spans()).otherwise(empty)


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", scope: int = SCOPE) -> DataFrame:
    """One row per document: ``doc_id``, ``base`` and ``linked``, arrays of (start, rank, end) spans.

    ``rank`` numbers the kinds as in ``KIND_ORDER``. ``linked`` holds weak parts within ``scope`` characters of
    a part with another role. A null or empty text has no spans. Rows that repeat an id are told apart.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    nothing = F.array().cast("array<struct<start:int,rank:int,end:int>>")
    spans = stage(docs.select(
        F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("doc_id"),
        F.array_sort(F.concat(find_all(text, ASSIGN, "assign", 2, 8), find_all(text, ACCESS, "access"),
                              find_all(text, HEX, "hex"))).alias("base"),
        F.concat(find_all(text, BARE_KEY, "linked_key"), find_all(text, ENDPOINT, "linked_endpoint"),
                 find_all(text, IDENTIFIER, "linked_identifier")).alias("weak"),
    ), "secret-spans")
    linked = link_parts(spans, scope).groupBy("row").agg(F.array_sort(F.collect_set("part")).alias("linked"))
    return (spans.join(linked, "row", "left")
            .select("doc_id", "base", F.coalesce("linked", nothing).alias("linked")))


def link_parts(spans: DataFrame, scope: int) -> DataFrame:
    """Weak parts with a part of another role within ``scope`` characters, by an interval join.

    Both sides are cut into bins as wide as the scope, so a part meets only its own and the two next bins.
    Weak parts inside a certain finding are left out.
    """
    def role(part: str) -> Column:
        return F.get(F.array(*[F.lit(name) for name in ROLES]), F.col(f"{part}.rank"))

    apart = F.filter("weak", lambda w: ~F.exists("base", lambda b: (b["start"] < w["end"]) & (w["start"] < b["end"])))
    parts = (spans.where(F.size("weak") > 0).select("row", F.explode(F.concat("base", apart)).alias("part"))
             .withColumn("bin", F.floor(F.col("part.start") / scope).cast("int")))
    others = parts.select("row", F.col("part").alias("other"), F.explode(F.array(*[F.col("bin") + step for step in (-1, 0, 1)])).alias("bin"))
    weak = parts.where(F.col("part.rank") >= KIND_ORDER["linked_key"])
    near = F.abs(F.col("part.start") - F.col("other.start")) <= scope
    telling = F.least("part.rank", "other.rank") < KIND_ORDER["linked_endpoint"]
    return weak.join(others, ["row", "bin"]).where(near & telling & (role("part") != role("other"))).select("row", "part")


def span_list(spans: Column) -> Column:
    """Spans as text, ``kind:start:end`` joined by commas."""
    names = F.array(*[F.lit(kind) for kind in KIND_ORDER])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(names, s["rank"]), s["start"].cast("string"), s["end"].cast("string"))), ",")
