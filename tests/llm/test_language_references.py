import random

from shoplens.llm.quality import judge_quality, language_references


def test_given_references_judge_few_documents_like_many(spark):
    rng = random.Random(3)
    common = [f"{a}{b}" for a in ("the", "and", "of", "in", "to") for b in ("", "re", "s")]

    def prose():
        return " ".join(rng.choice(common) if rng.random() < 0.6 else "".join(rng.choices("etaoinshr", k=6)) for _ in range(150))

    table = " ".join(f"{rng.randrange(10**6)}|{rng.randrange(10**6)};" for _ in range(150))
    docs = spark.createDataFrame([(i, prose(), "xx") for i in range(130)] + [(999, table, "xx")], "doc_id long, text string, lang string")
    references = language_references(docs)
    few = docs.where("doc_id IN (1, 2, 999)")
    assert {r.doc_id: r.quality.kept for r in judge_quality(docs).where("doc_id IN (1, 2, 999)").collect()} == {1: True, 2: True, 999: False}
    assert {r.doc_id: r.quality.kept for r in judge_quality(few, references=references).collect()} == {1: True, 2: True, 999: False}
