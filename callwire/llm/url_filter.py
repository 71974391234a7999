"""URL rules looked up in a cascade of Bloom filters, exact and without a join.

A Bloom filter knows every listed key but also lets some others pass. All keys that
the corpus holds are known, so those false positives are
found and stored in a second filter, the listed keys that pass it
in a third, and so on until no key is mistaken. For the keys of
the corpus the cascade then answers exactly, from a few bits a listed key.

A key is a rule's host and path together, such as `example.com/en/`. A page's keys
are its host's suffixes joined to its path's beginnings, in the shapes that the rules have.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, functions as F

from callwire.llm.storage import saved

HASHES = 4
BITS_PER_KEY = 8
# A cascade travels with the tasks; a longer list of rules needs a join instead.
MAX_FILTER_BYTES = 64 * 1024 * 1024


def with_host_and_path(pages: DataFrame, url: str = "url") -> DataFrame:
    """pages with `host` (lower case) and `path`; both empty for a null url or one without `://`."""
    rest = F.when(F.instr(url, "://") > 0, F.expr(f"substring({url}, instr({url}, '://') + 3)")).otherwise(F.lit(""))
    host = F.translate(F.regexp_extract(rest, r"^([^/?#]*)", 1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return pages.withColumns({"host": F.coalesce(host, F.lit("")), "path": F.coalesce(path, F.lit(""))})


def page_keys(rules: list[tuple[str, str]]) -> Column:
    """All keys of a page (columns host, path) in the shapes of the given (host, path) rules."""
    shapes = sorted({(host.count(".") + 1, len(path)) for host, path in rules})
    keys = []
    for labels, length in shapes:
        fits = (F.size(F.split("host", r"\.")) >= labels) & (F.length("path") >= length)
        keys.append(F.when(fits, F.concat(F.substring_index("host", ".", -labels), F.substring("path", 1, length))))
    return F.array_compact(F.array(*keys)) if keys else F.array().cast("array<string>")


class BloomFilter:
    """The bits of one level; `holds` tests a key column with built-in functions only."""

    def __init__(self, keys: DataFrame, n: int, level: int):
        self.level, self.bits = level, max(64, 8 * math.ceil(n * BITS_PER_KEY / 8))
        if self.bits > 8 * MAX_FILTER_BYTES:
            raise ValueError(f"{n} keys need more than {MAX_FILTER_BYTES} bytes; join the rules instead")
        places = F.explode(F.array(*[self._place(F.col("key"), i) for i in range(HASHES)]))
        octets = (keys.select(places.alias("bit")).groupBy(F.floor(F.col("bit") / 8).alias("at"))
                  .agg(F.bit_or(F.expr("shiftleft(1, cast(bit % 8 as int))")).alias("octet")))
        self.data = bytearray(self.bits // 8)
        for row in octets.toLocalIterator():
            self.data[row["at"]] = row["octet"]

    def _place(self, key: Column, i: int) -> Column:
        return F.pmod(F.xxhash64(key, F.lit(self.level), F.lit(i)), F.lit(self.bits))

    def holds(self, key: Column) -> Column:
        def is_set(place):
            octet = F.ascii(F.decode(F.substring(F.lit(bytes(self.data)), (place / 8).cast("int") + 1, F.lit(1)),
                                     "ISO-8859-1"))
            return F.getbit(octet, (place % 8).cast("int")) == 1

        found = is_set(self._place(key, 0))
        for i in range(1, HASHES):
            found &= is_set(self._place(key, i))
        return found


class Cascade:
    """Exact membership in `listed` for every key of `universe` (both with one column, key)."""

    def __init__(self, listed: DataFrame, universe: DataFrame):
        self.levels: list[BloomFilter] = []
        inside, outside = listed.distinct(), universe.join(listed, "key", "left_anti").distinct()
        while n := inside.count():
            level = BloomFilter(inside, n, len(self.levels))
            self.levels.append(level)
            inside, outside = saved(outside.where(level.holds(F.col("key")))), inside

    def holds(self, key: Column) -> Column:
        """Passing a level says listed, then not listed, in turn; the last level passed is right."""
        answer = F.lit(len(self.levels) % 2 == 1)
        for i in reversed(range(len(self.levels))):
            answer = F.when(self.levels[i].holds(key), answer).otherwise(F.lit(i % 2 == 1))
        return answer


def judge_urls(pages: DataFrame, rules: list[tuple[str, str, str]], otherwise: str = "allow") -> DataFrame:
    """pages (with a column url) and `host`, `path`, `rule` and `verdict`.

    rules are (verdict, host, path). One fits its host and all subdomains where the path starts with its own;
    the longest wins. Without one, `rule` is null and the verdict is
    `otherwise`. Columns of those four names are replaced.
    """
    spark = pages.sparkSession
    pages = with_host_and_path(pages.drop("rule", "verdict"))
    keys = page_keys([(host, path) for _, host, path in rules])
    universe = saved(pages.select(F.explode(keys).alias("key")).distinct())
    verdicts = sorted({verdict for verdict, _, _ in rules})
    cascades = {v: Cascade(spark.createDataFrame([(h + p,) for w, h, p in rules if w == v], "key string"), universe)
                for v in verdicts}

    def listed(key):
        found = F.lit(False)
        for cascade in cascades.values():
            found |= cascade.holds(key)
        return found

    fitting = F.transform(F.filter(keys, listed), lambda k: F.struct(F.length(k).alias("length"), k.alias("key")))
    verdict = F.lit(otherwise)
    for v in verdicts:
        verdict = F.when(F.col("rule").isNotNull() & cascades[v].holds(F.col("rule")), v).otherwise(verdict)
    return pages.withColumn("rule", F.array_max(fitting)["key"]).withColumn("verdict", verdict)
