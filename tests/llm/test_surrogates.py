"""Personal data, all made up for the test, and its surrogates."""

import re

from roastery.llm import surrogates

TEXTS = [
    "Mail ann.lee7@mail1.example.com or ANN.LEE7@mail1.example.com, call (708) 555-3138 or +1 (708) 555-3138.",
    "Mr. John Smith met Mrs. Smith and Mr. Smith. Herr MÜLLER, г-жа Анна Петрова, Dr Who.",
    "4644348398010899 and 4644-3483-9801-0899 from 11.145.154.170, 078-05-1120; version 1.2.3.4.5, year 2024-01-02",
    "nothing here", None, "", "ann.lee7@mail1.example.com", "x@y.example.org" * 1 + " end",
]


def luhn(number):
    d = [int(c) for c in reversed(re.sub(r"\D", "", number))]
    return sum(d[0::2]) + sum(sum(divmod(2 * x, 10)) for x in d[1::2])


def test_surrogates_keep_form_and_identity(spark, folder):
    rows = [(i, t, "own") for i, t in enumerate(TEXTS)] + [(0, TEXTS[0], "own")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_replaced string")
    found = surrogates.replace_personal_data(docs, "key", folder).collect()
    assert len(found) == len(rows)
    new = {r.doc_id: r for r in found}
    assert sorted(r.text for r in found if r.doc_id == 0) == [new[0].text] * 2
    m = re.fullmatch(r"Mail ([a-z]{3}\.[a-z]{3}\d@example\.\w+) or (\S+), call (\(\d{3}\) \d{3}-\d{4}) or \+1 (.*)\.", new[0].text)
    assert m and m[1] == m[2] == new[6].text and m[3] == m[4] != "(708) 555-3138" and new[0].n_replaced == 4
    m = re.fullmatch(r"Mr\. (\w+) (\w+) met Mrs\. (\w+) and Mr\. (\w+)\. Herr (\w+), г-жа ([А-я]+а|[А-я]+я) ([А-я]+), Dr Who\.", new[1].text)
    assert m and m[2] == m[3] == m[4] != "Smith" and m[5].isupper() and "John" not in new[1].text
    m = re.fullmatch(r"(4\d{15}) and (4\d{3}-\d{4}-\d{4}-\d{4}) from (\d+\.\d+\.\d+\.\d+), (\d{3}-\d{2}-\d{4}); version 1.2.3.4.5, year 2024-01-02", new[2].text)
    assert m and m[1] == m[2].replace("-", "") != "4644348398010899" and luhn(m[1]) % 10 == 0
    assert [new[i].text for i in (3, 4, 5)] == TEXTS[3:6] and new[4].n_replaced == 0


def test_many_names_stay_distinct(spark, folder):
    names = ["".join(chr(97 + (i // 26**k) % 26) for k in range(4)) for i in range(9000)]
    entities = spark.createDataFrame([("family", n) for n in names], "kind string, key string")
    found = surrogates.distinct_surrogates(entities, "key", folder).collect()
    assert len({r.new for r in found}) == len(found) == len(names) and not {r.new for r in found} & set(names)
    again = surrogates.distinct_surrogates(entities, "key", folder + "2").collect()
    assert set(map(tuple, again)) == set(map(tuple, found))


def test_odd_documents(documents, folder):
    found = surrogates.replace_personal_data(documents, "key", folder)
    assert found.columns == [*documents.columns, "n_replaced"] and found.count() == documents.count()
    assert found.filter("text rlike '555-[0-9]{4}.{0,3} *[a-z.]+[0-9]+@mail'").count() == 0
    assert surrogates.replace_personal_data(documents.limit(0), "key", folder + "2").count() == 0


def test_all_of_a_name_goes_wherever_it_stands(spark, folder):
    texts = ["Smith came. Mr John Michael Smith's car: SMITH, Smith-led, John and a smith. Mr. J. R. Smith; Smithson",
             "Señor Juan García López met Señor García and López.", "Smith has no title here.",
             "josé.garcia@x.org, 写信给lee@x.org", "+49 30 12345678 or 0049 30 12345678 or +33 1 23 45 67 89 or +44 (0)20 7946 0958."]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    new = {r.doc_id: r for r in surrogates.replace_personal_data(docs, "key", folder).collect()}
    m = re.fullmatch(r"(\w+) came\. Mr (\w+) (\w+) (\w+)'s car: (\w+), (\w+)-led, (\w+) and a smith\. Mr\. [A-Z]\. [A-Z]\. (\w+); Smithson", new[0].text)
    assert m and "Smith" != m[1] == m[4] == m[5].capitalize() == m[6] == m[8] and m[2] == m[7] != "John" and m[3] != "Michael"
    assert m[5].isupper() and new[0].n_replaced == 6
    m = re.fullmatch(r"Señor (\w+) (\w+) (\w+) met Señor (\w+) and (\w+)\.", new[1].text)
    assert m and m[2] == m[4] != "García" and m[3] == m[5] != "López"
    assert new[2].text == texts[2]
    assert re.fullmatch(r"[a-z]{4}\.[a-z]{6}@example\.\w+, 写信给[a-z]{3}@example\.\w+", new[3].text) and "jos" not in new[3].text
    m = re.fullmatch(r"\+49 (\d\d \d{8}) or 0049 (\d\d \d{8}) or \+33 (\d(?: \d\d){4}) or \+44 \(0\)(\d\d \d{4} \d{4})\.", new[4].text)
    assert m and m[1] == m[2] != "30 12345678" and m[3] != "1 23 45 67 89" and m[4] != "20 7946 0958"


def test_crowded_numbers_stay_distinct(spark, folder):
    rows = [("phone", f"{i:05}") for i in range(60_000)] + [("phone", str(i)) for i in range(10)]
    found = surrogates.distinct_surrogates(spark.createDataFrame(rows, "kind string, key string"), "key", folder).collect()
    assert len({r.new for r in found}) == len(rows) and all(len(r.new) == len(r.key) for r in found)
    assert sum(r.new == r.key for r in found) < 20


def test_shuffled_addresses_and_cards_stay_distinct(spark):
    rows = [("ip", f"{i % 256}.{i // 256}.0.255") for i in range(5000)] + [("card", f"4{i:012}") for i in range(5000)]
    entities = spark.createDataFrame(rows, "kind string, key string").selectExpr("*", "0 AS attempt", "true AS crowded")
    found = entities.withColumn("new", surrogates.surrogate("key")).collect()
    assert len({r.new for r in found}) == len(rows)
    assert all(re.fullmatch(r"4\d{12}", r.new) if r.kind == "card" else all(0 <= int(b) < 256 for b in r.new.split(".")) for r in found)


def test_short_addresses_get_longer_when_they_run_out(spark, folder):
    rows = [("email", f"{a}@mail{i}.org") for a in "abc" for i in range(200)]
    found = surrogates.distinct_surrogates(spark.createDataFrame(rows, "kind string, key string"), "key", folder).collect()
    assert len({r.new for r in found}) == len(rows)


def test_names_keep_their_script_and_titles_are_many(spark, folder):
    texts = ["Mr Νίκος Παπάς", "Dr Anna Weber and Herr Prof. Dr. Weber", "Mr 王 met 王.", "Mrs 김민지, Dr محمد x", "Dr. Oleg Petrov, Dr. Olga Petrov"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    new = {r.doc_id: r.text for r in surrogates.replace_personal_data(docs, "key", folder).collect()}
    assert re.fullmatch(r"Mr [Α-Ω][α-ω]+ [Α-Ω][α-ω]+", new[0]) and "Νίκος" not in new[0] and "Παπάς" not in new[0]
    m = re.fullmatch(r"Dr (\w+a) (\w+) and Herr Prof\. Dr\. (\w+)", new[1])
    assert m and m[1] != "Anna" and m[2] == m[3] != "Weber"
    m = re.fullmatch(r"Mr ([一-龥]) met ([一-龥])\.", new[2])
    assert m and m[1] == m[2] != "王"
    m = re.fullmatch(r"Mrs ([가-힣]{3}), Dr ([\u0628-\u063a]{4}) x", new[3])
    assert m and m[1] != "김민지"
    m = re.fullmatch(r"Dr\. (\w+) (\w+), Dr\. (\w+a) (\w+)", new[4])
    assert m and m[2] == m[4] and m[1] != m[3]
