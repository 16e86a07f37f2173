import itertools
import random
import re

from creditmart.llm import line_dedup
from tests.llm.rows import documents, nothing, prose

PASSAGE = "a passage of many words that several documents share " + " ".join(f"word{c}" for c in "abcdefghijklmnopqrst")


def cleaned(spark, texts, **options):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return {r.doc_id: r for r in line_dedup.drop_recurring_lines(docs, **options).collect()}


def test_the_first_document_keeps_a_recurring_line(spark):
    found = cleaned(spark, [f"own line of the first document\n{PASSAGE}", f"{PASSAGE}\nown line of the second\n\nshort", f"x\n{PASSAGE}\n{PASSAGE}"])
    assert found[0].text.endswith(PASSAGE) and found[0].n_dropped == 0
    assert found[1].text == "own line of the second\n\nshort" and (found[1].n_lines, found[1].n_dropped) == (4, 1)
    assert found[2].text == "x" and found[2].n_dropped == 2


def test_variable_fields_share_a_template(spark):
    found = cleaned(spark, ["order 17 was shipped on 2024-01-02", "order 18 was shipped on 2024-02-03", "order 18 was returned on 2024-02-03"])
    assert [found[i].text for i in range(3)] == ["order 17 was shipped on 2024-01-02", "", "order 18 was returned on 2024-02-03"]
    changed = PASSAGE.replace("wordk", "another")
    assert cleaned(spark, [PASSAGE, changed])[1].text == ""


def test_rows_of_numbers_recur_only_as_they_are(spark):
    long = " ".join(str(i) for i in range(20))
    texts = [f"12 40 7 95\n{long}", f"3 8 61 2\n{long} ".replace(" 19 ", " 77 "), "12 40 7 95\nsales in four regions 1 2 3 4", "sales in four regions 5 6 7 8"]
    found = cleaned(spark, texts)
    assert [found[i].text for i in range(4)] == [*texts[:2], "sales in four regions 1 2 3 4", texts[3]]


def test_passages_inside_longer_lines_go(spark):
    first, second = (" ".join(f"{x}{c}" for c in "abcdefghijklmnopqrstuvwxyz") + ". " for x in ("red", "blue"))
    texts = [f"Here the first text begins. {first}{second}", f"A second text has its own start. {first}{second}It has its own ending too.", f"{second}Yes it is. But this is new."]
    found = cleaned(spark, [*texts, "Here the first text begins. It goes on in its own way."])
    assert found[0].text == texts[0]
    assert (found[1].text, found[1].n_dropped) == ("A second text has its own start. It has its own ending too.", 0)
    assert found[2].text == "Yes it is. But this is new."
    assert found[3].text == "Here the first text begins. It goes on in its own way."


def test_lines_of_one_document_stay(spark):
    assert cleaned(spark, [f"{PASSAGE}\n{PASSAGE}", "something else in this text"])[0].n_dropped == 0


def test_odd_rows_and_columns_stay(spark):
    docs = documents(spark)
    found = line_dedup.drop_recurring_lines(docs)
    assert set(found.columns) == {*docs.columns, "n_lines", "n_dropped"}
    rows = found.collect()
    assert len(rows) == docs.count()
    by_id = {r.doc_id: r for r in rows}
    assert by_id[6].text is None and by_id[6].n_lines == 0
    assert by_id[1].text == "" and by_id[0].text == prose(200, 1)
    assert by_id[None].text == "no identifier"
    assert line_dedup.drop_recurring_lines(nothing(spark)).count() == 0


def test_new_text_inside_a_recurring_line_stays(spark):
    """A hundred new words in a long line, also when a third document shares only those."""
    start, end = (" ".join(f"{x}{i}" for i in map(chr, range(0x4E00, 0x4E00 + 150))) for x in ("s", "e"))
    new = " ".join(f"n{i}" for i in map(chr, range(0x5E00, 0x5E00 + 100)))
    old = " ".join(f"o{i}" for i in map(chr, range(0x5E00, 0x5E00 + 100)))
    found = cleaned(spark, [f"{start} {old} {end}", f"{start} {new} {end}", f"{new} and these are words of its own"])
    assert new in found[1].text and "and these are words of its own" in found[2].text


def test_equals_a_plain_search_for_earlier_sentences(spark):
    rng = random.Random(5)
    sentences = [" ".join(rng.choices("abcdefgh", k=rng.randint(1, 9))) + ". " for _ in range(60)]
    texts = ["\n".join("".join(rng.choices(sentences, k=rng.randint(1, 9))).strip() for _ in range(6)) for _ in range(40)]
    parts = lambda line: re.findall(r" ?[^.]*\.", line)
    first = {}
    for i, text in enumerate(texts):
        for sentence in re.findall(r"[^.\n]*\.", text):
            first.setdefault(sentence.strip(), i)
    found = cleaned(spark, texts)
    for i, text in enumerate(texts):
        lines = []
        for line in text.split("\n"):
            recurs = [first[p.strip()] < i for p in parts(line)]
            kept = []
            for known, run in itertools.groupby(zip(recurs, parts(line)), key=lambda x: x[0]):
                run = "".join(p for _, p in run)
                n = len(run.split())
                if not (known and (n >= 16 or (all(recurs) and n >= 4))):
                    kept.append(run)
            if kept:
                lines.append("".join(kept).strip())
        assert found[i].text == "\n".join(lines)


def test_sentences_are_dealt_once_on_their_way_to_the_documents(spark):
    """Passages, lines and documents are put together where the sentences of a document lie."""
    rows = spark.createDataFrame([(1, 2, 0, 3, i, 9) for i in (0, 1, 2)], "doc_id long, text_key int, position int, n_parts int, part int, n_words int")
    found = line_dedup._passages(rows, 4).groupBy("doc_id", "text_key").count()
    assert found._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1


def test_passages_of_a_line_are_listed_unless_it_goes_as_a_whole(spark):
    places = [(0, 3, i) for i in (0, 1, 2)] + [(1, 9, i) for i in (0, 1, 3, 5, 6)]
    rows = [(1, 2, position, n_parts, part, 8) for position, n_parts, part in places]
    rows = spark.createDataFrame(rows + rows, "doc_id long, text_key int, position int, n_parts int, part int, n_words int")
    found = {r.position: sorted(r.parts) for r in line_dedup._passages(rows, 4).collect()}
    assert found == {0: [], 1: [0, 1, 5, 6]}
