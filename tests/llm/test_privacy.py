import re

from pyspark.sql import functions as F

from ordermart.llm import privacy

# All persons, addresses and numbers are made up for these tests.
TEXTS = {
    1: "Write to ann.lee7@mail.test or Ann.Lee7@mail.test, 10.20.30.40!",
    2: "Mr. John Smith met Mrs. Jane Smith. Later Mr. Smith called +1 (212) 555-0147.",
    3: "господин Иванов и госпожа Иванова",
    4: 'token = "' + "0a1b2c3d" * 5 + '", card 4111 1111 1111 1111, id 123-45-6789',
    5: "Nothing here: 3.14, v1.2.3, 2024-01-01, 12345 and a@b.",
    6: "", 7: None, 8: "ann.lee7@mail.test",
}


def masked(spark, key="k"):
    docs = spark.createDataFrame(list(TEXTS.items()), "doc_id bigint, text string").withColumn("entity", F.lit("x"))
    out = privacy.replace_personal_data(docs, key)
    assert out.columns == docs.columns
    return {r.doc_id: r.text for r in out.collect()}


def test_surrogates_keep_kind_format_and_identity(spark):
    got = masked(spark)
    first, second, ip = re.fullmatch(r"Write to (\S+) or (\S+), (\S+)!", got[1]).groups()
    assert first == got[8] != second and re.fullmatch(r"[a-z]{3}\.[a-z]{3}\d@[a-z]+\.example", first)
    assert all(0 <= int(x) < 256 for x in ip.split(".")) and ip != "10.20.30.40"
    man, woman, again = re.fullmatch(r"Mr\. (\w+ \w+) met Mrs\. (\w+ \w+)\. Later Mr\. (\w+) called "
                                     r"\+1 \(\d{3}\) \d{3}-\d{4}\.", got[2]).groups()
    assert man.split()[1] == woman.split()[1] == again != "Smith" and man.split()[0] != woman.split()[0]
    assert woman.split()[0].endswith("a") and "555-0147" not in got[2]
    assert re.fullmatch(r"господин [А-Я][а-я]+[^а] и госпожа [А-Я][а-я]+а", got[3]) and "Иванов" not in got[3]
    assert re.fullmatch(r'token = "[0-9a-f]{40}", card \d{4} \d{4} \d{4} \d{4}, id \d{3}-\d{2}-\d{4}', got[4])
    assert "4111" not in got[4] and "0a1b2c3d" not in got[4]
    assert all(got[i] == TEXTS[i] for i in (5, 6, 7))
    assert got == masked(spark) and got[8] != masked(spark, "other")[8]


def test_no_name_of_a_person_stays(spark):
    docs = spark.createDataFrame([
        (1, "Mr. John Smith called. Smith's car left, John stayed. Smithson too."),
        (2, "Lopez? Mrs. Anna Maria Lopez and Mr. J. Berg Mrs. Lopez-Berg. Maria, Berg, Lopez-Berg."),
        (3, "Smith left."),
    ], "doc_id bigint, text string")
    got = {r.doc_id: r.text for r in privacy.replace_personal_data(docs, "k").collect()}
    john, smith, again, first = re.fullmatch(
        r"Mr\. (\w+) (\w+) called\. (\w+)'s car left, (\w+) stayed\. Smithson too\.", got[1]).groups()
    assert (again, first) == (smith, john) and smith != "Smith" and john != "John"
    lopez, anna, maria, last, berg, both, *later = re.fullmatch(
        r"(\w+)\? Mrs\. (\w+) (\w+) (\w+) and Mr\. J\. (\w+) Mrs\. (\w+)\. (\w+), (\w+), (\w+)\.", got[2]).groups()
    assert lopez == last and later == [maria, berg, both]
    assert not {"Anna", "Maria", "Lopez", "Berg"} & set(re.findall(r"\w+", got[2]))
    assert got[3] == "Smith left."


def test_collisions_are_drawn_again(spark):
    # One letter before the @ leaves few surrogates, so many collide at first.
    values = [f"email:{a}{b}@x.test" for a in "abcdefghijklmnopqrstuvwxyz" for b in "0123456789"]
    rows = privacy.assign_surrogates(spark.createDataFrame([(v,) for v in values], "entity string"), "k").collect()
    assert {r.entity for r in rows} == set(values)
    assert len({r.surrogate for r in rows} | {v[6:] for v in values}) == 2 * len(values)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id bigint, text string")
    assert privacy.replace_personal_data(docs, "k").count() == 0


def test_each_kind_is_found(spark):
    # All made up for this test; the pattern is that of the surrogate.
    kinds = [("Call 212-555-0147 now", r"Call \d{3}-\d{3}-\d{4} now"), ("or 212.555.0147.", r"or \d{3}\.\d{3}\.\d{4}\."),
             ("mail jürgen@müller.test!", r"mail [a-z]{6}@[a-z]+\.example!"),
             ("host 2001:db8::8a2e:370:7334 up", r"host \d{4}:[a-f]{2}\d::\d[a-f]\d[a-f]:\d{3}:\d{4} up"),
             ("host fe80:0:0:0:1:2:3:4 up", r"host [a-f]{2}\d\d(:\d){7} up"),
             ("id=AKIA" + "Q7W3" * 4, r"id=AKIA([A-F]\d){8}"), ("sk_live_" + "aB3d" * 6, r"sk_live_([a-f][A-F]\d[a-f]){6}"),
             ("Dr. John Smith left. Smith!", r"Dr\. [A-Z][a-z]+ ([A-Z][a-z]+) left\. \1!"),
             ("Hi, my name is Anna Berg.", r"Hi, my name is [A-Z][a-z]+a [A-Z][a-z]+\."),
             ("Меня зовут Иван Петров", r"Меня зовут [А-Я][а-я]+ [А-Я][а-я]+")]
    clean = ["my name is not known", "std::add, dead::beef, 12:30:45 and 1.2.3", "The Doctor left.", "2024-01-01 555-0147", "sk_live_ is a prefix"]
    docs = spark.createDataFrame(list(enumerate([k for k, _ in kinds] + clean)), "doc_id int, text string")
    got = {r.doc_id: r.text for r in privacy.replace_personal_data(docs, "k").collect()}
    for i, (text, pattern) in enumerate(kinds):
        assert got[i] != text and re.fullmatch(pattern, got[i]), (text, got[i])
    assert [got[len(kinds) + i] for i in range(len(clean))] == clean
