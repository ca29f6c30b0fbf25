from ledgerflow.llm.decontamination import benchmark_matches
from tests.llm.texts import frame, odd_texts

QUESTION = "Yesterday Maria walked 5 miles to the old market and bought 3 pears for John, then 5 plums for Maria."


def matches(spark, texts, items):
    items = spark.createDataFrame(list(items.items()), "item_id long, text string")
    return {(r.doc_id, r.item_id): r.same for r in benchmark_matches(frame(spark, texts), items).collect()}


def test_copies_and_new_parameters_match(spark):
    changed = "Yesterday Anna walked 12 km to the old market and bought 4 pears for Tom, then 12 plums for Anna."
    partly = "Yesterday Anna walked 12 km to the old market and bought 4 pears for Tom, then 77 plums for Eve."
    texts = odd_texts() | {20: f"Some words before. {QUESTION} And after.", 21: changed, 22: partly,
                           23: "Yesterday Anna walked to the old market and slept."}
    items = {7: QUESTION, 8: None, 9: "", 10: "too short"}
    assert matches(spark, texts, items) == {(20, 7): True, (21, 7): False, (22, 7): False}


def test_inconsistent_values_do_not_match(spark):
    item = "the team gave 4 red cups and 4 blue cups and 4 green cups and 4 black cups away"
    text = "the team gave 1 red cups and 2 blue cups and 3 green cups and 5 black cups away"
    assert matches(spark, {1: text, 2: item.replace("4", "9")}, {5: item}) == {(2, 5): False}


def test_every_occurrence_is_judged_on_its_own(spark):
    first = "Yesterday Anna walked 12 km to the old market and bought 4 pears for Tom, then 12 plums for Anna."
    second = "Yesterday Eve walked 31 km to the old market and bought 8 pears for Bob, then 31 plums for Eve."
    longer = second.replace("the old market", "the old and crowded market")
    third = first.replace("12", "57").replace("Anna", "Ida").replace("Tom", "Max").replace("4", "6")
    texts = {1: f"{first} {QUESTION} {second}", 2: f"{first} {second} {third}", 3: f"{third} {longer} {first}"}
    assert matches(spark, texts, {7: QUESTION}) == {(1, 7): True, (2, 7): False, (3, 7): False}


def test_items_without_a_telling_template_match_verbatim(spark):
    numbers = "12 34 56 78 90 11 22 33 44 plus 55"
    texts = {1: "Say: what is 7 times 8? Then go.", 2: "what is 7 times 9", 3: f"so {numbers} it is", 4: numbers[3:]}
    assert matches(spark, texts, {5: "What is 7 times 8?", 6: numbers, 7: "?!"}) == {(1, 5): True, (3, 6): True}


def test_repeated_items_and_empty_tables(spark):
    twice = spark.createDataFrame([(7, QUESTION), (7, QUESTION)], "item_id long, text string")
    docs = frame(spark, {1: QUESTION + " " + QUESTION})
    assert benchmark_matches(docs.unionByName(docs), twice).count() == 1
    assert benchmark_matches(docs.limit(0), twice).count() == 0
    assert benchmark_matches(docs, twice.limit(0)).count() == 0
