"""Replacing personal data by surrogates of the same kind and form.

Every entity of the corpus gets one surrogate, derived from a secret key, so
that it is the same person, number or address wherever it occurs, and nobody
without the key can tell who it was.  Surrogates are compared over the whole
corpus: two entities never share one, and none is a real entity.

Everything here is built from Spark's own column functions.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roastery.llm.text import match, stored, whole_text

MALE = r"Mr|Herrn?|Monsieur|Señor|Sr|г-н"
FEMALE = r"Mrs|Ms|Miss|Frau|Madame|Mme|Señora|Sra|г-жа"
ACADEMIC = r"Dr|Prof|Professor|Doctor"  # titles that tell no gender
TITLES = rf"(?:(?:{MALE}|{FEMALE}|{ACADEMIC})\.? )+"
SPANISH = r"Señora?|Sra?"  # titles before names that end in two family names
LETTER = r"[\p{L}\p{M}]"
# Hyphens and apostrophes join parts of a name, but a possessive 's is none.
JOINT = rf"(?:-|['’](?!s(?!{LETTER})))(?={LETTER})"
NAME = rf"\p{{Lu}}(?:{LETTER}++|(?={JOINT}))(?:{JOINT}{LETTER}++)*+"
INITIALS = r"(?:\p{Lu}\.)++"
NO_NAME = rf"(?!(?:The|And|Of|For|From|With|Was|Has|She|They|But|Who)(?!{LETTER}))"  # follow a title or name in headlines

# Scripts written without spaces are apart, so that an address doesn't take in the sentence before it.
UNSPACED = r"\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}"
# Without capitals nothing tells where a name ends: one word counts, or up to four characters that stand alone, else three.
UNCASED = rf"(?:[{UNSPACED}]{{1,4}}+(?![{UNSPACED}])|[{UNSPACED}]{{3}}|[\p{{Lo}}&&[^{UNSPACED}]]{LETTER}*+)"
MAIL_CHAR = rf"[\p{{L}}\p{{M}}\p{{N}}._%+\-&&[^{UNSPACED}]]"
HOST_CHAR = rf"[\p{{L}}\p{{M}}\p{{N}}\-&&[^{UNSPACED}]]"
EMAIL = rf"(?:{MAIL_CHAR}++|[{UNSPACED}]++)@(?:{HOST_CHAR}++(?:\.{HOST_CHAR}++)++|[{UNSPACED}]++(?:\.[{UNSPACED}]++)++)"
OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
IP = rf"(?<![\d.]){OCTET}(?:\.{OCTET}){{3}}(?![\d]|\.\d)"
COUNTRY = r"1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3}"  # calling codes
ABROAD = r"(?<!\d)(?:\+[1-9]|00[1-9]\d{0,2}[ ./-])(?:[ ()./-]{0,2}\d){7,14}(?!\d)"
LOCAL = r"(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\) ?|(?<!\d)\d{3}[ .-])\d{3}[ .-]\d{4}(?!\d)"
PHONE = rf"{LOCAL}|{ABROAD}"
CARD = r"(?<![\d.])\d{4}[ -]?\d{4}[ -]?\d{4}[ -]?\d{1,7}(?!\d)"
TAX_ID = r"(?<!\d)\d{3}-\d{2}-\d{4}(?!\d)"
PERSON = rf"(?<!\p{{L}}){TITLES}(?:(?:{INITIALS} )*+{NO_NAME}{NAME}(?: (?:{INITIALS} )*+{NO_NAME}{NAME})*+|{UNCASED})"
ENTITY = "|".join([EMAIL, IP, PHONE, CARD, TAX_ID, PERSON])

# Parts of invented names, by script.
SYLLABLES = {
    "latin": "ba be bo da de do fa fe ga go ha he jo ka ke ko la le lo ma me mo na ne no pa pe ra re ro sa se so ta te to va ve wa zo",
    "cyrillic": "ба бе бо ва ве во га го да де до жа за зо ка ке ко ла ле ло ма ме мо на не но па пе ра ре ро са се со та те то фа фе ха",
    "greek": "βα βε βο γα γε γο δα δε δο ζα ζη κα κε κο λα λε λο μα με μο να νε νο πα πε ρα ρε ρο σα σε σο τα τε το φα φε φο χα",
}
ENDINGS = {
    "latin": {"male": "n rd s k", "female": "na lia ra ssa", "family": "man ler sen ton"},
    "cyrillic": {"male": "н р с м", "female": "на лия ра са", "family": "нко шин рук лец"},
    "greek": {"male": "νης ρος κης λας", "female": "να λια ρα σσα", "family": "δης κος πουλος νας"},
}
# First and last of a row of letters that names in other scripts are put together from.
LETTERS = {
    "Han": "一龥", "Hiragana": "かわ", "Katakana": "カワ", "Thai": "กฮ", "Hangul": "가힣", "Arabic": "بغ", "Hebrew": "את",
    "Devanagari": "कह", "Bengali": "কহ", "Tamil": "கஹ", "Armenian": "աֆ", "Georgian": "აჰ",
}


def digits(text: Column) -> Column:
    return F.regexp_replace(text, r"\D", "")


def number(digest: Column, at: Column | int, below: int) -> Column:
    """A number under ``below`` from eight hexadecimal digits of a digest."""
    at = F.lit(at) if isinstance(at, int) else at
    return F.pmod(F.conv(F.substr(digest, at, F.lit(8)), 16, 10).cast("long"), F.lit(below)).cast("int")


def pick(words: str, digest: Column, at: Column | int) -> Column:
    parts = words.split()
    return F.element_at(F.array(*map(F.lit, parts)), number(digest, at, len(parts)) + 1)


def several(n: Column, digest: Column, one: Callable[[Column], Column]) -> Column:
    """``n`` parts in a row, each made by ``one`` from another place of the digest."""
    return F.array_join(F.transform(F.sequence(F.lit(1), n), lambda i: one(F.pmod(i * 9, F.lit(57)) + 1)), "")


def shuffled(left: Column, right: Column, left_size: Column, right_size: Column, secret: str) -> Column:
    """Another pair of numbers under these sizes; different pairs stay different.

    Each step adds to one number what a keyed digest makes of the other, so
    that it could be taken back.
    """
    def step(pair: Column, i: Column) -> Column:
        add = lambda other: F.conv(F.left(F.sha2(F.concat_ws("|", F.lit(secret), "kind", i, other), 256), F.lit(15)), 16, 10).cast("long")
        return F.when(i % 2 == 0, F.struct(F.pmod(pair.a + add(pair.b), left_size).alias("a"), pair.b.alias("b"))).otherwise(
            F.struct(pair.a.alias("a"), F.pmod(pair.b + add(pair.a), right_size).alias("b")))

    return F.aggregate(F.sequence(F.lit(1), F.lit(8)), F.struct(left.cast("long").alias("a"), right.cast("long").alias("b")), step)


def shuffled_digits(text: Column, secret: str) -> Column:
    """Other digits, as many; different ones stay different."""
    half = F.floor(F.length(text) / 2).cast("int")
    rest = F.length(text) - half
    size = lambda n: F.pow(F.lit(10.0), n).cast("long")
    part = lambda start, n: F.concat(F.lit("0"), F.substr(text, start, n))
    pair = shuffled(part(F.lit(1), half), part(half + 1, rest), size(half), size(rest), secret)
    return F.concat(F.lpad(pair.a.cast("string"), half, F.lit("0")), F.lpad(pair.b.cast("string"), rest, F.lit("0")))


def filled(form: Column, new: Column) -> Column:
    """``form`` with its digits replaced by those of ``new``, in order."""
    def char(i: Column) -> Column:
        c = F.substr(form, i, F.lit(1))
        return F.when(c.rlike(r"\d"), F.substr(new, F.length(digits(F.substr(form, F.lit(1), i))), F.lit(1))).otherwise(c)

    return F.array_join(F.transform(F.sequence(F.lit(1), F.length(form)), char), "")


def checked(body: Column) -> Column:
    """A card number's digits with the check digit that they need."""
    def add(total: Column, i: Column) -> Column:
        d = F.substr(body, i, F.lit(1)).cast("int")
        double = F.pmod(F.length(body) - i, F.lit(2)) == 0
        return total + F.when(double, d * 2 - F.when(d > 4, 9).otherwise(0)).otherwise(d)

    total = F.aggregate(F.sequence(F.lit(1), F.length(body)), F.lit(0), add)
    return F.concat(body, F.pmod(-total, F.lit(10)).cast("string"))


def entity_parts(found: Column) -> Column:
    """What a match consists of: kind, key (equal for all ways of writing it), form as written, and the text before it.

    Each of a person's names is a part of its own, so that a later mention by
    family name alone stays the same person.
    """
    def part(kind: Column | str, key: Column, form: Column = found, lead: Column = F.lit("")) -> Column:
        kind = F.lit(kind) if isinstance(kind, str) else kind
        return F.struct(kind.alias("kind"), key.alias("key"), form.alias("form"), lead.alias("lead"))

    title = F.regexp_extract(found, f"^{TITLES}", 0)
    names = F.split(F.substr(found, F.length(title) + 1), " ")
    told = lambda titles: title.rlike(rf"(?:^| )(?:{titles})\.? ")
    gender = F.when(told(MALE), "male").when(told(FEMALE) | F.get(names, F.lit(0)).rlike("(?i)[aàáâäаяαάη]$"), "female").otherwise("male")
    families = F.when(title.rlike(rf"^(?:{SPANISH})\.? ") & (F.size(names) > 2), 2).otherwise(1)
    person = F.transform(names, lambda name, i: part(F.when(i < F.size(names) - families, gender).otherwise("family"),
                                                     F.lower(name), name, F.when(i == 0, title).otherwise(" ")))
    dialled = digits(F.regexp_replace(found, r"\(0\)", ""))
    phone = F.when(found.rlike(r"^(?:\+|00)"), F.regexp_replace(dialled, rf"^(?:00)?(?:{COUNTRY})", "")).otherwise(dialled)
    return (F.when(found.contains("@"), F.array(part("email", F.lower(found))))
            .when(title != "", person)
            .when(found.rlike(f"^{IP}$"), F.array(part("ip", found)))
            .when(found.rlike(f"^(?:{PHONE})$"), F.array(part("phone", phone)))
            .when(found.rlike(f"^{TAX_ID}$"), F.array(part("tax", digits(found))))
            .otherwise(F.array(part("card", digits(found)))))


def surrogate(secret: str) -> Column:
    """The surrogate key for the columns kind, key, attempt and crowded.

    Names and addresses get longer with every attempt.  Numbers can't; where
    they are crowded, they are shuffled among themselves.
    """
    kind, key = F.col("kind"), F.col("key")
    digest = F.sha2(F.concat_ws("|", F.lit(secret), "kind", "key", "attempt"), 256)
    numerals = F.translate(digest, "abcdef", "012345")

    def letter(i: Column) -> Column:
        c, h = F.substr(key, i, F.lit(1)), F.conv(F.substr(digest, F.pmod(i * 2, F.lit(62)) + 1, F.lit(2)), 16, 10).cast("int")
        return (F.when(c.rlike(LETTER), F.char(h % 26 + 97)).when(c.rlike(r"\p{N}"), (h % 10).cast("string")).otherwise(c))

    more = F.left(F.translate(digest, "0123456789", "ghijklmnop"), F.col("attempt"))
    local = F.concat(more, F.array_join(F.transform(F.sequence(F.lit(1), F.instr(key, "@")), letter), ""))
    octets = [(number(digest, at, 254) + 1).cast("string") for at in (1, 9, 17, 25)]
    area, exchange = (F.translate(F.substring(numerals, at, 1), "01", "23") for at in (1, 4))

    def name(script: str) -> Column:
        parts, ends = several(F.col("attempt") + 2, digest, lambda at: pick(SYLLABLES[script], digest, at)), ENDINGS[script]
        end = F.when(kind == "male", pick(ends["male"], digest, 5)).when(kind == "female", pick(ends["female"], digest, 5))
        return F.concat(parts, F.coalesce(end, pick(ends["family"], digest, 5)))

    def unlike(first: str, last: str) -> Column:
        """As many letters as the name has, and one more for each attempt."""
        point = lambda at: F.lpad(F.hex(number(digest, at, ord(last) - ord(first) + 1) + ord(first)), 4, "0")
        return several(F.length(key) + F.col("attempt"), digest, lambda at: F.decode(F.unhex(point(at)), "UTF-16BE"))

    named = name("latin")
    for script, (first, last) in LETTERS.items():
        named = F.when(key.rlike(rf"\p{{Is{script}}}"), unlike(first, last)).otherwise(named)
    for script in ("greek", "cyrillic"):
        named = F.when(key.rlike(rf"\p{{Is{script}}}"), name(script)).otherwise(named)

    byte = lambda i: F.element_at(F.split(key, r"\."), i).cast("int")
    pair = shuffled(byte(1) * 256 + byte(2), byte(3) * 256 + byte(4), F.lit(65536), F.lit(65536), secret)
    address = F.concat_ws(".", *[F.floor(half / 256) if high else half % 256 for half in (pair.a, pair.b) for high in (True, False)])
    crowded = (F.when(kind == "ip", address).when(kind == "card", F.concat(F.left(key, F.lit(1)), shuffled_digits(F.substr(key, F.lit(2)), secret)))
               .otherwise(shuffled_digits(key, secret)))
    return (F.when(F.col("crowded"), crowded)
            .when(kind == "email", F.concat(local, pick("example.com example.org example.net", digest, 41)))
            .when(kind == "ip", F.concat_ws(".", *octets))
            .when(kind == "phone", F.when(F.length(key) == 10, F.concat(area, F.substring(numerals, 2, 2), exchange, F.substring(numerals, 5, 6)))
                  .otherwise(F.concat(area, F.substr(numerals, F.lit(2), F.length(key) - 1))))
            .when(kind == "tax", F.concat(F.lit("9"), F.substring(numerals, 2, 8)))
            .when(kind == "card", checked(F.concat(F.substring(key, 1, 1), F.substr(numerals, F.lit(2), F.length(key) - 2))))
            .otherwise(named))


def with_room(entities: DataFrame) -> DataFrame:
    """Add crowded: whether the corpus has over a quarter of all numbers of this kind and length that surrogates could be."""
    numeric, digits_ = F.col("kind").isin("phone", "card", "tax"), F.length("key")
    sized = entities.withColumn("digits", F.when(numeric, digits_).otherwise(0))
    room = (F.when(F.col("kind") == "ip", 254.0**4).when(F.col("kind") == "tax", 1e8)
            .when(F.col("kind") == "card", F.pow(F.lit(10.0), F.col("digits") - 2)).when(F.col("kind") == "phone", 0.64 * F.pow(F.lit(10.0), "digits")))
    full = sized.groupBy("kind", "digits").agg(F.count("*").alias("n")).select("kind", "digits", F.coalesce(4 * F.col("n") > room, F.lit(False)).alias("crowded"))
    return match(sized, full, ["kind", "digits"]).drop("digits")


def distinct_surrogates(entities: DataFrame, secret: str, folder: str) -> DataFrame:
    """One surrogate for each kind and key: no two alike, and none a real key.

    Entities whose surrogate is taken try again with the next one of theirs.
    Only where the corpus has too many of all possible numbers of a kind can
    a surrogate be the real number of another entity.
    """
    tried = with_room(entities.select("kind", "key").distinct()).withColumn("attempt", F.lit(0))
    same = Window.partitionBy("kind", "new").orderBy("attempt", "key")
    for step in count():
        named = tried.withColumn("new", surrogate(secret))
        real = tried.select("kind", F.col("key").alias("new"), F.lit(True).alias("real"))
        taken = ~F.col("crowded") & ((F.row_number().over(same) > 1) | F.coalesce("real", F.lit(False)))
        tried = stored(match(named, real, ["kind", "new"]).withColumn("taken", taken).drop("real"), f"{folder}/surrogates-{step}")
        if tried.filter("taken").isEmpty():
            return tried.select("kind", "key", "new")
        tried = tried.select("kind", "key", "crowded", (F.col("attempt") + F.col("taken").cast("int")).alias("attempt"))


def cased(new: Column, form: Column) -> Column:
    """A new name with the capitals of the one it replaces; initials stay initials."""
    initials = F.regexp_replace(form, F.lit(r"\p{Lu}"), F.upper(F.left(new, F.lit(1))))
    return F.when(form.endswith("."), initials).when(form.rlike(r"\p{Ll}"), F.initcap(new)).otherwise(F.upper(new))


def written(form: Column) -> Column:
    """The surrogate in the way the original was written."""
    kind, new = F.col("kind"), F.col("new")
    numerals = F.concat(F.substr(digits(form), F.lit(1), F.greatest(F.length(digits(form)) - F.length(new), F.lit(0))), new)
    return (F.when(kind.isin("email", "ip"), new).when(kind.isin("phone", "card", "tax"), filled(form, numerals)).otherwise(cased(new, form)))


def known_names(replaced: Column) -> Column:
    """A document's names, longer ones first, each once with the surrogate of its first mention.

    ``replaced`` has the key, at, part and new of each mention, sorted.
    """
    once = F.filter(replaced, lambda n, i: ~F.get(replaced, i - 1).key.eqNullSafe(n.key))
    return F.reverse(F.transform(once, lambda n: F.struct(n.key, n.new)))


def with_names_replaced(piece: Column, names: Column, pattern: Column) -> Column:
    """A piece of text with every untitled mention of ``names``, which ``pattern`` finds, replaced."""
    found = F.regexp_extract_all(piece, pattern, F.lit(0))
    new = lambda form: cased(F.element_at(names, F.lower(form)), form)
    return F.array_join(F.zip_with(F.split(piece, pattern, -1), found, lambda gap, form: F.concat(
        gap, F.when(form.isNull(), "").otherwise(F.coalesce(new(form), form)))), "")


def replace_personal_data(docs: DataFrame, secret: str, folder: str) -> DataFrame:
    """Replace e-mail and IP addresses, phone, card and tax numbers, and titled names in every whole text.

    A name that has a title somewhere in a document is replaced throughout it.
    Returns the columns of ``docs`` with the new text, and n_replaced, which
    replaces a column of this name.  A surrogate keeps the original's
    punctuation, country code and card type; names keep gender, script and
    capitals.  Null texts stay null.  Rows that are alike get the same text.
    ``folder`` is a new folder for the table of surrogates.
    """
    rows = docs.select(F.struct(*[c for c in docs.columns if c != "n_replaced"]).alias("doc"), "doc_id", "text",
                       F.xxhash64("text").alias("hash"))
    found = F.regexp_extract_all(whole_text(), F.lit(ENTITY), F.lit(0))
    found = docs.select("doc_id", F.xxhash64("text").alias("hash"), F.posexplode(found).alias("at", "found"))
    parts = stored(found.select("doc_id", "hash", "at", F.posexplode(entity_parts(F.col("found"))).alias("part", "entity"))
                   .select("doc_id", "hash", "at", "part", "entity.*"), f"{folder}/entities")
    replaced = match(parts, distinct_surrogates(parts, secret, folder), ["kind", "key"])
    output = F.struct("at", "part", F.concat("lead", written(F.col("form"))).alias("new"))
    is_name = F.col("kind").isin("male", "female", "family") & ~F.col("form").endswith(".")
    mention = F.when(is_name, F.struct("key", "at", "part", "new"))
    changes = replaced.groupBy("doc_id", "hash").agg(F.array_sort(F.collect_set(output)).alias("changes"),
                                                     F.array_sort(F.collect_set(mention)).alias("mentions"))
    changes = changes.withColumn("names", F.when(F.size("mentions") > 0, known_names(F.col("mentions")))).drop("mentions")
    known = F.array_join(F.transform("names", lambda n: n.key), "|")
    pattern = F.concat(F.lit(rf"(?<!{LETTER})(?=[\p{{Lu}}\p{{Lo}}])(?iu:"), known, F.lit(rf")(?!{LETTER})"))
    changes = changes.withColumns({"pattern": pattern, "names": F.map_from_entries("names")})
    joined = match(rows, changes, ["doc_id", "hash"])
    joined = joined.withColumn("pieces", F.when(F.col("changes").isNotNull(), F.split("text", ENTITY, -1)))
    untitled = F.aggregate("pieces", F.lit(0), lambda n, p: n + F.regexp_count(p, F.col("pattern")))
    number_of = F.size(F.filter("changes", lambda c: c.part == 0)) + F.when(F.col("names").isNotNull(), untitled).otherwise(0)
    number_of = F.coalesce(number_of, F.lit(0)).cast("long")
    clean = F.transform("pieces", lambda p: with_names_replaced(p, F.col("names"), F.col("pattern")))
    joined = joined.withColumns({"number_of": number_of, "pieces": F.when(F.col("names").isNotNull(), clean).otherwise(F.col("pieces"))})
    changed = F.transform("changes", lambda c: F.concat(F.when(c.part == 0, F.get("pieces", c.at)).otherwise(""), c.new))
    text = F.concat(F.array_join(changed, ""), F.element_at("pieces", -1))
    return joined.select(F.col("doc").withField("text", F.coalesce(text, "text")).alias("doc"),
                         F.col("number_of").alias("n_replaced")).select("doc.*", "n_replaced")
