"""Extra columns of the input, whatever their names, neither break an operator nor get lost."""

from pyspark.sql import functions as F

from tardy.llm.contamination import benchmark_hits, drop_contaminated
from tardy.llm.licenses import find_licenses
from tardy.llm.line_rules import clean_lines
from tardy.llm.mixing import mix_sources, take_mix
from tardy.llm.quality import drop_bad, score_quality
from tardy.llm.secrets import find_secrets, redact_secrets
from tardy.llm.simhash import drop_near_duplicates, near_duplicates

# Names that the operators use for columns of their own.
NAMES = ("version print root component_id kept_id kept_version gone_id gone_version mix_id mix_source mix_version "
         "copies place rows size slice label lang_hash source_hash text_score page_score quality_score good found "
         "spans tokens line measures clean_text n_words kept of text_version places start stop words page least "
         "unnamed node first doc seed taken finish range score labels item_id items n_hit contaminated").split()


def test_clashing_names(spark):
    text = "a b c d e f g h i j k l m n o p q r s t"
    plain = spark.createDataFrame(
        [(i, f"{text[i:]} {i}", f"s{i % 2}", "en") for i in range(12)] + [(None, None, None, None)],
        "doc_id long, text string, source string, lang string")
    docs = plain.select("*", *[F.lit("own").alias(name) for name in NAMES])
    items = spark.createDataFrame([(1, text[:30])], "item_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(12)], "doc_id long, quality int")
    for run in (near_duplicates, lambda d: benchmark_hits(d, items), find_licenses, find_secrets, mix_sources,
                clean_lines, lambda d: score_quality(d, labels)):
        assert run(docs).count() == 13
    for run in (lambda d: drop_bad(d, labels), drop_near_duplicates, lambda d: drop_contaminated(d, items),
                redact_secrets):
        kept = run(docs)
        assert kept.columns == docs.columns
        assert kept.count() == run(plain).count() > 0
        assert kept.where("kept_id = 'own' AND version = 'own' AND good = 'own' AND measures = 'own'").count() == kept.count()
    assert take_mix(docs).count() == take_mix(plain).count() > 0
