"""What corpus filters take out and what they leave, on texts made up for the tests."""

import base64
import random

from tidemark.llm import decontaminate, language, mixing, secrets


def der(tag, *parts):
    body = b"".join(parts)
    return bytes([tag, len(body)]) + body


def test_a_signed_hash_is_no_key():
    # Made-up bytes in the two-field form that encrypted keys and signed hashes share.
    held = lambda kind: der(0x30, der(0x30, der(6, bytes.fromhex(kind)), der(5)), der(4, bytes(range(64))))
    sha512, encryption = held("608648016503040203"), held("2a864886f70d01050d")
    assert not secrets.is_private_key(sha512) and secrets.is_private_key(encryption)
    kinds = lambda data: [s[0] for s in secrets.find_secrets(f"x {base64.b64encode(data).decode()} y")]
    assert kinds(sha512) == [] and kinds(encryption) == ["base64_key"]


def test_noise_goes_and_labelled_documents_stay(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text", "lang").where("lang is not null and text rlike '[a-z]'")
    picks = random.Random(4)
    # Random consonants, encoded bytes and a sentence in a language that no document is in.
    noise = [" ".join("".join(picks.choices("bcdfghjklmnpqrstvwxz", k=picks.randrange(3, 9))) for _ in range(60)) for _ in range(20)]
    noise += [base64.b64encode(picks.randbytes(300)).decode() for _ in range(20)]
    noise += ["Сегодня утром мы пошли на рынок и купили свежий хлеб, молоко и немного овощей."]
    kept = language.keep_identified(docs.union(spark.createDataFrame([(-k, t, None) for k, t in enumerate(noise, 1)], docs.schema)))
    known, made_up = kept.selectExpr("count_if(doc_id >= 0)", "count_if(doc_id < 0)").first()
    assert known >= 0.99 * docs.count() and made_up == 0


def test_mixing_works_alike_with_few_and_many_labels(spark):
    picks = random.Random(6)
    words = {"good": ["river", "stone", "paper", "light"], "toxic": ["fool", "scum", "trash", "idiot"]}
    kinds = ["good", "toxic"] * 600
    texts = [" ".join(picks.choices(words[kind] + ["and", "the", "of"], k=40)) for kind in kinds]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    labels = spark.createDataFrame([(k, int(kind == "toxic"), 1) for k, kind in enumerate(kinds)], "doc_id long, toxic int, quality int")
    for most in (12, 1200):
        kept = {r[0] for r in mixing.sample_to_targets(docs, labels.where(f"doc_id < {most}")).select("doc_id").collect()}
        assert len(kept & set(range(0, 1200, 2))) >= 580 and len(kept & set(range(1, 1200, 2))) <= 60, most


def test_filters_send_each_text_to_a_task_once(spark, capsys):
    docs = spark.createDataFrame([(1, "one two three"), (2, None), (3, "four five")], "doc_id long, text string")
    benchmark = spark.createDataFrame([("a", "five")], "item_id string, text string")
    capsys.readouterr()
    for filtered in (decontaminate.drop_contaminated(docs, benchmark), language.predict(docs, language.fit(docs.selectExpr("*", "'en' as lang")), docs.columns)):
        filtered.explain("formatted")
        sent = next(part for part in capsys.readouterr().out.split("\n\n") if "MapInArrow" in part and "Input" in part)
        assert "text#" not in sent.split("Arguments")[0]
    assert {r["doc_id"] for r in decontaminate.drop_contaminated(docs, benchmark).collect()} == {1, 2}
