"""Licence statements found by a trained classifier of paragraphs and confirmed against templates.

Only column expressions and Spark's own classifier run here. A paragraph is a line of text. The runs of one to
three words that it shares with the templates are the features of a sparse logistic regression over the licence
families and ``none``, which learns from pieces of the templates and from all paragraphs of the corpus. The least
confidence at which a family counts is taken from all these paragraphs as well. A paragraph the classifier gives
to a family but whose words its template does not hold is a licence of ``unknown`` family.
"""

from __future__ import annotations

import re

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel, NGram
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.llm.storage import written
from lodestar.operators.rows import keep_where

# How notices of each licence family usually read, and the paragraphs of the short licences.
TEMPLATES = {
    "apache": [
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License."
        " You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
        "Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an AS IS BASIS,"
        " WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied."
        " See the License for the specific language governing permissions and limitations under the License.",
    ],
    "bsd": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met.",
        "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.",
        "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer"
        " in the documentation and/or other materials provided with the distribution.",
        "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products"
        " derived from this software without specific prior written permission.",
        "THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS AS IS AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING,"
        " BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT"
        " SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL"
        " DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS"
        " INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE"
        " OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.",
        "Released under the BSD 3-Clause License.",
        "Use of this source code is governed by a BSD-style license.",
    ],
    "cc": [
        "Licensed under CC BY 4.0.",
        "Licensed under CC BY-NC 4.0.",
        "Licensed under CC BY-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
        "This work is licensed under the Creative Commons Attribution-ShareAlike 4.0 International License. To view a copy of this license,"
        " visit http://creativecommons.org/licenses/by-sa/4.0/ or send a letter to Creative Commons, PO Box 1866, Mountain View, CA 94042, USA.",
    ],
    "gpl": [
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation,"
        " either version 3 of the License, or (at your option) any later version.",
        "This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of"
        " MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU General Public License for more details.",
        "You should have received a copy of the GNU General Public License along with this program."
        " If not, see https://www.gnu.org/licenses/.",
    ],
    "mit": [
        "Released under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"
        " (the Software), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge,"
        " publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do"
        " so, subject to the following conditions:",
        "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.",
        "THE SOFTWARE IS PROVIDED AS IS, WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF"
        " MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE"
        " FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN"
        " CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.",
    ],
    "mpl": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with"
        " this file, You can obtain one at https://mozilla.org/MPL/2.0/.",
    ],
}
# The notices of these relatives differ from those of the GPL in the name alone.
for _family, _name in (("agpl", "GNU Affero General Public License"), ("lgpl", "GNU Lesser General Public License")):
    TEMPLATES[_family] = [text.replace("GNU General Public License", _name) for text in TEMPLATES["gpl"]]
FAMILIES = ["none", *TEMPLATES]
OTHERS = 5_000  # what all corpus paragraphs weigh together at most in training, where each piece of a template weighs 1
TERMS = r"(?i)licen[cs]|copyright|software|redistribut"  # each template has one of these
PIECE = 4  # fewest words of a template that make an example
STEPS = 8  # places at most at which pieces of a template start or end, about
CONFIRMED = 0.6  # share of runs of two words: a statement's that templates hold, or a template's that the statement holds
LEAST = 0.5  # bounds of the least confidence of a licence
SURE = 0.9


def words_of(paragraph: Column) -> Column:
    """Words of letters, digits and dots between them, in lower case."""
    return F.regexp_extract_all(F.lower(paragraph), F.lit(r"[\p{L}\p{N}]+(?:\.[\p{N}]+)*"), F.lit(0))


def word_runs(words: Column, longest: int, shortest: int = 1) -> Column:
    """All runs of ``shortest`` to ``longest`` neighbouring words."""

    def of_length(n: int) -> Column:
        starts = F.when(F.size(words) >= n, F.sequence(F.lit(1), F.size(words) - n + 1)).otherwise(F.array().cast("array<int>"))
        return F.transform(starts, lambda i: F.array_join(F.slice(words, i, n), " "))

    return F.concat(*map(of_length, range(shortest, longest + 1)))


def with_runs(rows: DataFrame) -> DataFrame:
    """Add ``runs``: all runs of one to three ``words``, as ``word_runs`` gives them, by Spark's own transformer."""
    for n in (2, 3):
        rows = NGram(n=n, inputCol="words", outputCol=f"__runs{n}").transform(rows)
    return rows.withColumn("runs", F.concat("words", "__runs2", "__runs3"))


def template_pieces(spark: SparkSession) -> DataFrame:
    """Training rows of ``runs`` and ``label``: pieces of each template."""
    templates = spark.createDataFrame(
        [(float(FAMILIES.index(family)), text) for family, texts in TEMPLATES.items() for text in texts], "label double, text string"
    ).withColumn("words", words_of(F.col("text")))
    size = F.size("words")
    step = F.greatest(F.lit(1), F.ceil(size / STEPS).cast("int"))
    return (
        templates.withColumn("start", F.explode(F.sequence(F.lit(1), F.greatest(F.lit(1), size - PIECE + 1), step)))
        .withColumn("n", F.explode(F.sequence(F.least(F.lit(PIECE), size), F.greatest(F.lit(PIECE), size - F.col("start") + 1), step)))
        .select("label", word_runs(F.slice("words", F.col("start"), F.col("n")), 3).alias("runs"))
    )


def template_runs() -> list[str]:
    """All runs of one to three words in the templates."""
    texts = [_plain_words(text) for texts in TEMPLATES.values() for text in texts]
    return sorted({" ".join(words[i : i + n]) for words in texts for n in (1, 2, 3) for i in range(len(words) - n + 1)})


def overlaps(words: Column) -> Column:
    """For each family, how well its templates and a paragraph agree, by their runs of two words.

    This is the share of the paragraph's runs that the templates hold or, if larger, the share of one template's
    runs that the paragraph holds: a notice may stand among other text.
    """

    def shares(own: Column) -> Column:
        common = lambda pairs: F.size(F.array_intersect(own, F.split(F.lit("|".join(sorted(pairs))), r"\|")))
        found = []
        for texts in TEMPLATES.values():
            held = [{" ".join(pair) for pair in zip(words, words[1:])} for words in map(_plain_words, texts)]
            whole = common(set().union(*held)) / F.greatest(F.lit(1), F.size(own))
            found.append(F.greatest(whole, *[common(pairs) / len(pairs) for pairs in held]))
        return F.array(*found)

    return F.get(F.transform(F.array(F.array_distinct(word_runs(words, 2, 2))), shares), 0)


def _plain_words(text: str) -> list[str]:
    return re.findall(r"[^\W_]+(?:\.\d+)*", text.lower())


def scan_licences(docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row for each licence statement: ``id``, ``position``, ``paragraph``, ``family``, ``confidence``, ``overlap``.

    ``position`` is the number of the paragraph in its text, from 0. ``family`` is ``unknown`` where the template
    does not confirm the classifier. Texts that are NULL, empty or without statements give no row. Each paragraph is
    judged where it is, so paragraphs are neither shuffled nor compared.
    """
    lines = docs.select(id, F.posexplode(F.split(text, "\n")).alias("position", "paragraph"))
    counter = CountVectorizerModel.from_vocabulary(template_runs(), inputCol="runs", outputCol="features", binary=True)
    # This filter doesn't move below the column that it reads, whose work would then be done once more for each use.
    worded = keep_where(lines.withColumn("words", words_of(F.col("paragraph"))), F.size("words") > 0)
    # Paragraphs that templates explain are no examples of other text.
    explained = F.when(F.col("paragraph").rlike(TERMS), F.array_max(overlaps(F.col("words"))) >= 0.5).otherwise(False)
    read = counter.transform(with_runs(worded.withColumn("explained", explained)))
    paragraphs = written(read.select(id, "position", "paragraph", "explained", "features"), "licence-paragraphs")

    others = paragraphs.where("NOT explained")
    weight = min(1.0, OTHERS / max(1, others.count()))
    pieces = counter.transform(template_pieces(docs.sparkSession)).select("label", F.lit(1.0).alias("weight"), "features")
    examples = pieces.unionAll(others.select(F.lit(0.0), F.lit(weight), "features"))
    model = LogisticRegression(maxIter=25, regParam=1e-3, elasticNetParam=0.5, family="multinomial", weightCol="weight").fit(examples)

    def judge(rows: DataFrame) -> DataFrame:
        chances = vector_to_array(F.col("probability"))
        judged = model.transform(rows).withColumn("__chances", F.slice(chances, 2, len(TEMPLATES)))
        return judged.withColumn("confidence", F.array_max("__chances"))

    # About one in a thousand of the other paragraphs may count, unless they are as sure as licences are.
    limit = judge(others).agg(F.percentile_approx("confidence", 0.999)).first()[0]
    least = min(SURE, max(LEAST, limit or 0.0))
    names = F.array(*map(F.lit, TEMPLATES))
    found = keep_where(judge(paragraphs), F.col("confidence") >= least).withColumn("words", words_of(F.col("paragraph")))
    found = found.withColumn("family", F.get(names, F.array_position("__chances", F.col("confidence")).cast("int") - 1))
    found = found.withColumn("overlap", F.get(overlaps(F.col("words")), F.array_position(names, F.col("family")).cast("int") - 1))
    found = found.withColumn("family", F.when(F.col("overlap") >= CONFIRMED, F.col("family")).otherwise("unknown"))
    return found.select(id, "position", "paragraph", "family", "confidence", "overlap")
