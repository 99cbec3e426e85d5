"""The licence of each file of a source tree, from its own notice or the nearest directory's."""

from __future__ import annotations

import math
import zlib

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from brandpulse.llm.texts import column, stored

LICENCE_FILE = r"(?i)^(licen[cs]e|copying)([.\-_].*)?$"
#: Where a header ends that begins with one of these.
HEADERS = [(r"^/\*", r"\*/"), (r"^<!--", "-->"), (r"^(#|//|--|;|%)", r"\n(?!\s*(#|//|--|;|%))")]


def is_licence_file(path: Column) -> Column:
    return F.regexp_extract(path, "[^/]*$", 0).rlike(LICENCE_FILE)


def words(text: Column) -> Column:
    return F.array_distinct(F.filter(F.split(F.lower(text), r"[^a-z0-9]+"), lambda w: w != ""))


def header(text: Column) -> Column:
    """The comment that a text begins with, after a line for the shell; or else its first paragraph."""
    body = F.ltrim(F.when(text.startswith("#!"), F.split(text, r"\n", 2)[1]).otherwise(text), F.lit(" \t\r\n"))

    def first(body: Column) -> Column:
        out = F.split(body, r"\n\s*\n", 2)[0]
        for begin, end in HEADERS:
            out = F.when(body.rlike(begin), F.split(body, end, 2)[0]).otherwise(out)
        return out

    return F.coalesce(F.transform(F.array(body), first)[0], F.lit(""))


def once(value: Column, name: str) -> Column:
    """A column that is worked out once a row, however often later filters and columns use it."""
    return F.inline(F.array(F.struct(value.alias(name))))


def notices(files: DataFrame, templates: DataFrame, least: float) -> DataFrame:
    """``path``, ``licence`` and ``cosine`` of each file with a part like a template; the one that agrees in most.

    Parts are lines, sentences (they may be wrapped), the header and, of licence files, the whole text. Parts and
    templates are sparse TF-IDF vectors of their distinct words. Words weigh by the share of all lines that hold
    them; words that no template has only add to a part's length.
    """
    known = [r.word for r in templates.select(F.explode(words(F.col("text"))).alias("word")).distinct().orderBy("word").limit(10_001).collect()]
    if len(known) > 10_000:
        raise ValueError("templates have more than 10,000 words")
    of_known = lambda part: F.filter(words(part), lambda w: w.isin(known))
    lines = files.select(F.explode(F.split("text", "\n")).alias("line"))
    # an empty word for each line counts them all
    with_word = {r.word: r["count"] for r in lines.select(F.explode(F.concat(F.array(F.lit("")), of_known(F.col("line")))).alias("word")).groupBy("word").count().collect()}
    most = math.log(with_word.get("", 0) + 1)
    # maps are searched from end to end, so there are many small ones
    groups = [[] for _ in range(max(1, len(known) // 4))]
    for w in known:
        groups[zlib.crc32(w.encode()) % len(groups)] += [F.lit(w), F.lit((most - math.log(with_word.get(w, 0) + 1)) ** 2)]
    weights = F.array(*[F.create_map(*g).cast("map<string, double>") for g in groups])
    weight = lambda w: F.try_element_at(F.get(weights, (F.crc32(w.cast("binary")) % len(groups)).cast("int")), w)
    square = lambda held: F.aggregate(held, F.lit(0.0), lambda s, w: s + weight(w))
    whole = F.when(is_licence_file(F.col("path")), F.array("text")).otherwise(F.array().cast("array<string>"))
    parts = F.concat(F.split("text", "\n"), F.split("text", r"[.;:!?]\s"), F.array(header(F.col("text"))), whole)
    held = files.select("path", F.explode(parts).alias("part")).select("path", once(words(F.col("part")), "words")) \
        .select("path", F.size("words").alias("n"), once(F.filter("words", lambda w: w.isin(known)), "held"))
    # no word weighs more than one that no template has, so the share of known words bounds the cosine's square
    near = held.where(F.size("held") >= F.greatest(F.lit(1.0), F.col("n") * (least * least * 0.999))).select("path", "n", "held", once(square(F.col("held")), "of_held")) \
        .withColumn("of_part", F.col("of_held") + (F.col("n") - F.size("held")) * (most * most)).where(F.col("of_held") >= F.col("of_part") * (least * least * 0.999))
    listed = F.broadcast(templates.select("licence", words(F.col("text")).alias("theirs")).withColumn("of_template", square(F.col("theirs"))))
    scored = near.join(listed, F.col("of_held") >= F.col("of_template") * (least * least * 0.999)) \
        .select("path", "licence", "of_part", "of_template", once(square(F.array_intersect("held", "theirs")), "shared")) \
        .withColumn("cosine", F.col("shared") / F.greatest(F.sqrt(F.col("of_part") * F.col("of_template")), F.lit(1e-9))).where(F.col("cosine") >= least)
    best = F.max(F.struct("shared", "cosine", "licence"))
    return scored.groupBy("path").agg(best.alias("best")).select("path", "best.licence", "best.cosine")


def find_licences(files: DataFrame, templates: DataFrame, least: float = 0.8) -> DataFrame:
    """``path``, ``licence``, ``cosine`` and ``found_in`` for each path.

    ``files`` has ``path`` (parts joined by slashes) and ``text``; ``templates``, a few, have ``licence`` and
    ``text``. A file's own notice counts first: a line, a sentence, the header or the whole text of a licence file
    whose TF-IDF cosine to a template is ``least`` or more. Else it has the licence of a file named LICENSE or COPYING in its directory, or in the nearest
    one above that has one with a known notice. ``found_in`` is the file's own path, or that directory.
    Without either, all three are null. Rows without a path are left out; rows with one path count as one file.
    """
    files = files.where("path is not null").select("path", F.coalesce(column("text").cast("string"), F.lit("")).alias("text"))
    templates = templates.where("licence is not null and text is not null").select("licence", "text")
    parent = lambda path: F.regexp_replace(path, "/?[^/]*$", "")
    own = stored(notices(files, templates, least), "notices")
    of_directory = own.where(is_licence_file(F.col("path"))).groupBy(parent(F.col("path")).alias("above")) \
        .agg(F.max(F.struct("cosine", "licence")).alias("given"))
    directories = files.select(parent(F.col("path")).alias("directory")).distinct()
    parts = F.split("directory", "/")
    above = F.concat(F.array(F.lit("")), F.transform(F.sequence(F.lit(1), F.size(parts)), lambda n: F.array_join(F.slice(parts, 1, n), "/")))
    nearest = directories.withColumn("above", F.explode(F.array_distinct(above))).join(of_directory, "above") \
        .groupBy("directory").agg(F.max(F.struct(F.length("above").alias("depth"), "above", "given")).alias("nearest"))
    paths = files.select("path").distinct().withColumn("directory", parent(F.col("path")))
    inherited = paths.join(stored(nearest, "directories"), "directory", "left").join(own, "path", "left")
    mine = F.col("licence").isNotNull()
    return inherited.select("path", F.coalesce("licence", "nearest.given.licence").alias("licence"), F.coalesce("cosine", "nearest.given.cosine").alias("cosine"),
                            F.when(mine, F.col("path")).otherwise(F.col("nearest.above")).alias("found_in"))
