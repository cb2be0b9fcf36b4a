"""Licences of files in a tree: TF-IDF similarity of their notices to templates, then inheritance."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import StructType

from tidemark.frames import literal_rows
from tidemark.llm.components import written
from tidemark.llm.license_templates import TEMPLATES

#: Every notice has one of these; what lies apart from them isn't compared.
MARKER = "(?i)licen[cs]e|permission|redistribution"
LICENSE_FILE = "(?i)^(licen[cs]e|copying)"
FOLDER, NAME = "regexp_extract(path, '^(.*)/[^/]*$', 1)", "regexp_extract(path, '([^/]*)$', 1)"
DECLARED = r"(?i)SPDX-License-Identifier:[ \t]*([a-z0-9(][a-z0-9.+() -]*[a-z0-9+)])"


def _split(text: str) -> str:
    return f"split(lower({text}), '[^a-z0-9]+')"


def _terms(text: str) -> str:
    return f"filter({_split(text)}, w -> w <> '')"


def notices(marked: DataFrame) -> DataFrame:
    """(path, place, notice): what may state a file's licence, as lower-case words with single spaces.

    That is every line with a marker, alone and with the line after or before it, as notices are wrapped;
    every such block between blank lines, which covers headers; and the whole text of a licence file.
    """
    found = f"""concat(
        flatten(transform(lines, (line, i) -> if(line rlike '{MARKER}', array(
            line, concat_ws(' ', line, get(lines, i + 1)), concat_ws(' ', get(lines, i - 1), line)), array()))),
        filter(split(text, '\\n[ \\t\\r]*\\n'), block -> block rlike '{MARKER}'),
        if({NAME} rlike '{LICENSE_FILE}', array(text), array()))"""
    return marked.withColumn("lines", F.split("text", "\n")).select("path", F.posexplode(F.expr(
        f"array_distinct(transform({found}, n -> array_join({_terms('n')}, ' ')))")).alias("place", "notice"))


def term_weights(files: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """(term, idf, known) for all words of the texts and of the templates (``vocabulary``).

    Weights fall with the share of all files that have the word.
    """
    seen = files.select(F.explode(F.expr(f"array_distinct({_split('text')})")).alias("term")).groupBy("term").agg(F.count("*").alias("files")).filter("term <> ''")
    return seen.join(vocabulary.withColumn("known", F.lit(True)), "term", "full").select(
        "term", F.expr(f"ln({files.count() + 1} / (coalesce(files, 0) + 1)) + 1").alias("idf"), F.expr("known is not null").alias("known"))


def notice_matches(spark: SparkSession, files: DataFrame, least: float) -> DataFrame:
    """(path, license, similarity) for every file that declares an SPDX identifier or has a notice like a template.

    A word that no template has, such as a project's name, weighs no more than "license" does: a few of
    them change little, while a long sentence that merely names a licence stays dissimilar. Words that tell
    licences apart must be there. Each wording is compared once, however many files have it.
    """
    templates = literal_rows(spark, [(i, *t) for i, t in enumerate(TEMPLATES)], StructType.fromDDL("template int, license string, needed string, notice string"))
    words = templates.selectExpr("template", "license", "split(needed, ' ') as needed", f"explode({_terms('notice')}) as term").groupBy(
        "template", "license", "needed", "term").agg(F.count("*").alias("tf"))
    weight = written(spark, term_weights(files, words.select("term").distinct()), "licenses")
    most = weight.filter("term = 'license'").first()["idf"]

    goal = words.join(weight, "term").withColumn("goal", F.expr("tf * idf"))
    goal = goal.join(goal.groupBy("template").agg(F.sqrt(F.sum(F.expr("goal * goal"))).alias("goal_norm")), "template")
    marked = files.filter(F.col("text").rlike(MARKER))
    found = written(spark, notices(marked).withColumn("wording", F.sha2("notice", 256)), "licenses")
    terms = found.groupBy("wording").agg(F.first("notice").alias("notice")).select("wording", F.explode(F.split("notice", " ")).alias("term")).groupBy(
        "wording", "term").agg(F.count("*").alias("tf"))
    terms = written(spark, terms.join(weight, "term").selectExpr("wording", "term", f"tf * if(known, idf, least(idf, {most}D)) as own"), "licenses")
    norms = terms.groupBy("wording").agg(F.sqrt(F.sum(F.expr("own * own"))).alias("norm"))
    scores = terms.join(goal, "term").groupBy("wording", "template", "license").agg(
        F.sum(F.expr("own * goal")).alias("dot"), F.first("goal_norm").alias("goal_norm"),
        F.expr("count_if(array_contains(needed, term)) = first(size(needed)) as named")).filter("named").join(norms, "wording")
    best = scores.withColumn("similarity", F.expr("round(dot / (norm * goal_norm), 6)")).filter(F.col("similarity") >= least).groupBy("wording").agg(
        F.max_by(F.struct("license", "similarity"), F.struct("similarity", F.expr("-template"))).alias("best"))
    declared = marked.select("path", F.lit(-1).alias("place"), F.regexp_extract("text", DECLARED, 1).alias("license"), F.lit(1.0).alias("similarity")).filter("license <> ''")
    return found.join(best, "wording").select("path", "place", "best.*").union(declared).groupBy("path").agg(
        F.max_by(F.struct("license", "similarity"), F.expr("struct(place = -1, similarity, -place, license)")).alias("best")).select("path", "best.*")


def scan_licenses(spark: SparkSession, files: DataFrame, least: float = 0.7) -> DataFrame:
    """All columns of ``files`` (path, text, ...) but the text, with the licence of every file.

    ``license`` is the SPDX identifier that the file declares, whatever it is, with similarity 1; else that of
    its own notice or licence text, whose TF-IDF cosine to a template is ``least`` or more; else that of the
    licence file (LICENSE or COPYING) in the nearest directory above. ``found_in`` is the
    path it comes from and ``similarity`` the notice's. All three are null where there is none. Of several
    licence files in a directory the most similar counts, then the first by path. A null text has no
    notice, and a null path no licence. Rows with equal paths share the best notice among them.
    """
    tree = files.select("path", "text").filter("path is not null")
    own = written(spark, notice_matches(spark, tree, least), "licenses")
    above = own.filter(F.expr(NAME).rlike(LICENSE_FILE)).withColumn("folder", F.expr(FOLDER)).groupBy("folder").agg(
        F.min(F.struct(F.expr("-similarity as worse"), "path", "license", "similarity")).alias("best"))
    folders = tree.select(F.expr(FOLDER).alias("home")).distinct().withColumn("parts", F.split("home", "/")).select(
        "home", F.explode(F.expr("array_distinct(transform(sequence(0, size(parts)), n -> array_join(slice(parts, 1, n), '/')))")).alias("folder"))
    nearest = written(spark, folders.join(above, "folder").groupBy("home").agg(F.max_by("best", F.length("folder")).alias("best")), "licenses")
    kept = [c for c in files.columns if c not in ("text", "license", "similarity", "found_in")]
    return (files.select(*[f"`{c}`" for c in kept]).withColumn("_home", F.expr(FOLDER)).join(own.toDF("path", "_license", "_similarity"), "path", "left")
            .join(nearest.toDF("_home", "_best"), "_home", "left").select(
                *[f"`{c}`" for c in kept], F.expr("coalesce(_license, _best.license) as license"),
                F.expr("coalesce(_similarity, _best.similarity) as similarity"),
                F.expr("if(_license is not null, path, _best.path) as found_in")))
