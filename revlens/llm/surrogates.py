"""Personal data replaced by keyed surrogates of the same type.

One pattern finds mail and IP addresses, card, social-security and phone
numbers, and names after a title. A surrogate is derived from a keyed digest of
the entity, so every mention of an entity gets the same one in all documents.
The corpus' entities are then checked: where two would share a surrogate, or
one would equal a real entity, the derivation moves on for the later ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revlens.llm.texts import saved

# Titles that tell a person's gender; the others leave it open.
MALE = ["Mr", "Herr", "Monsieur", "Sr", "Señor", "Don", "г-н", "господин"]
FEMALE = ["Mrs", "Ms", "Miss", "Frau", "Mme", "Madame", "Sra", "Señora", "Doña", "г-жа", "госпожа"]
OPEN = ["Dr", "Prof"]
TITLE = rf"(?:{'|'.join(sorted(MALE + FEMALE + OPEN, key=len, reverse=True))})\.?"

EMAIL = r"[A-Za-z0-9._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"
IP = r"(?<![\d.])(?:\d{1,3}\.){3}\d{1,3}(?![\d.]*\d)"
CARD = r"(?<!\d)\d(?:[ -]?\d){12,18}(?!\d)"
SOCIAL = r"(?<!\d)\d{3}-\d{2}-\d{4}(?!\d)"
PHONE = r"(?:\+\d{1,3}[ .-]?(?:\(\d{1,4}\)[ .-]?)?|(?<!\d)\(\d{3}\) ?|(?<!\d)\d{3}[.-])\d{2,4}(?:[ .-]?\d{2,4}){1,4}(?!\d)"
PERSON = rf"(?<!\p{{L}}){TITLE} \p{{Lu}}[\p{{L}}'-]+(?: \p{{Lu}}[\p{{L}}'-]+)?"
ANY = "|".join([EMAIL, IP, CARD, SOCIAL, PHONE, PERSON])

# Attempts at a surrogate of the usual length. Later ones are longer each time,
# so that they don't run out where a corpus has all numbers of a short format.
USUAL_ATTEMPTS = 4

# Sixteen syllables per script; five of them, one per hexadecimal digit, make a name.
LATIN = ["ba", "de", "fi", "go", "ka", "le", "mi", "no", "pa", "re", "si", "to", "va", "ne", "li", "ro"]
CYRILLIC = ["ба", "де", "фи", "го", "ка", "ле", "ми", "но", "па", "ре", "си", "то", "ва", "не", "ли", "ро"]


def recognise(entities: DataFrame) -> DataFrame:
    """Add kind, gender, and ``who``: what all spellings of one entity share.

    That is the digits alone for numbers, and lower-case text for the others.
    """
    entity = F.col("entity")
    kind = (
        F.when(entity.contains("@"), "email")
        .when(entity.rlike(rf"^{TITLE} "), "person")
        .when(entity.rlike(r"^(?:\d{1,3}\.){3}\d{1,3}$"), "ip")
        .when(entity.rlike(r"^\d{3}-\d{2}-\d{4}$"), "social")
        .when(entity.rlike(r"^\d(?:[ -]?\d){12,18}$"), "card")
        .otherwise("phone")
    )
    title = F.regexp_extract("entity", r"^([^ .]+)", 1)
    rows = entities.withColumns(
        {
            "kind": kind,
            "gender": F.when(title.isin(MALE), "n").when(title.isin(FEMALE), "na").otherwise("s"),
            "name": F.regexp_replace("entity", rf"^{TITLE} ", ""),
            "numbers": F.regexp_replace("entity", "[^0-9]", ""),
        }
    )
    plain = (
        F.when(F.col("kind") == "person", F.concat_ws(" ", "gender", F.lower("name")))
        .when(F.col("kind").isin("email", "ip"), F.lower("entity"))
        .otherwise(F.col("numbers"))
    )
    return rows.withColumn("who", F.concat_ws(":", "kind", plain))


def fill(shape: Column, digits: Column) -> Column:
    """``shape`` with its digits replaced in turn by those of ``digits``."""
    # Each part but perhaps the first begins with a digit of the shape.
    lead = F.when(shape.rlike("^[0-9]"), 0).otherwise(1)

    def part(text: Column, i: Column) -> Column:
        return F.when(i < lead, text).otherwise(F.concat(F.substr(digits, i - lead + 1, F.lit(1)), F.substr(text, F.lit(2))))

    return F.array_join(F.transform(F.split(shape, "(?=[0-9])"), part), "")


def luhn_digit(body: Column) -> Column:
    """The check digit that makes ``body`` and it a valid card number."""
    doubled = F.transform(F.split(F.reverse(body), ""), lambda d, i: d.cast("int") * F.when(i % 2 == 0, 2).otherwise(1))
    total = F.aggregate(doubled, F.lit(0), lambda s, d: s + F.when(d > 9, d - 9).otherwise(d))
    return ((10 - total % 10) % 10).cast("string")


def longer() -> Column:
    """By how many syllables or pairs of digits the current attempt exceeds the usual length."""
    return F.least(F.greatest(F.col("attempt") - (USUAL_ATTEMPTS - 1), F.lit(0)), F.lit(12))


def invented_name(word: Column, key: str, ending: Column) -> Column:
    """A name for one word of a name, in its script and letter case."""
    digest = F.sha2(F.concat_ws("\u0001", F.lit(key), F.lower(word), "attempt"), 256)
    digits = F.split(F.substr(digest, F.lit(1), 5 + longer()), "")
    cyrillic = word.rlike(r"\p{IsCyrillic}")
    syllables = F.when(cyrillic, F.array(*map(F.lit, CYRILLIC))).otherwise(F.array(*map(F.lit, LATIN)))
    made = F.array_join(F.transform(digits, lambda d: F.get(syllables, F.conv(d, 16, 10).cast("int"))), "")
    made = F.initcap(F.concat(made, F.when(cyrillic, F.translate(ending, "nas", "нас")).otherwise(ending)))
    return F.when((word == F.upper(word)) & (F.length(word) > 1), F.upper(made)).otherwise(made)


def with_surrogates(entities: DataFrame, key: str) -> DataFrame:
    """Add ``new`` to recognised entities with their ``attempt``.

    Numbers keep their separators, phone numbers also the country code and
    cards the first digit and a valid check digit. Names keep title, script and
    letter case; the endings of given names follow the gender. Names and numbers
    are longer where all surrogates of the usual length were taken.
    """
    rows = entities.withColumn("digest", F.sha2(F.concat_ws("\u0001", F.lit(key), "who", F.col("attempt").cast("string")), 256))
    rows = rows.withColumns(
        {
            "digits": F.translate("digest", "abcdef", "012345"),
            "names": F.split("name", " "),
            "country": F.regexp_extract("entity", r"^(\+\d{1,3})?", 0),
        }
    )
    body = F.concat(F.substr("entity", F.lit(1), F.lit(1)), F.substr("digits", F.lit(1), F.length("numbers") - 2))
    rows = rows.withColumn("body", F.when(F.col("kind") == "card", body))
    letters = F.translate(F.substr("digest", F.lit(1), F.lit(10)), "0123456789", "ghijklmnop")
    tail = F.when(F.col("entity").rlike("[0-9][^@]*@"), F.concat(F.lit("."), F.substr("digits", F.lit(11), F.lit(2)))).otherwise("")
    octets = [F.conv(F.substr("digest", F.lit(2 * i + 1), F.lit(2)), 16, 10) for i in range(4)]
    given = F.size("names") - 1
    person = F.transform("names", lambda w, i: invented_name(w, key, F.when(i < given, F.col("gender")).otherwise("s")))
    new = (
        F.when(F.col("kind") == "email", F.concat(letters, tail, F.lit("@example.org")))
        .when(F.col("kind") == "ip", F.array_join(F.array(*octets), "."))
        .when(F.col("kind") == "card", fill(F.col("entity"), F.concat("body", luhn_digit(F.col("body")))))
        .when(F.col("kind") == "person", F.concat(F.regexp_extract("entity", rf"^{TITLE} ", 0), F.array_join(person, " ")))
        .otherwise(F.concat("country", fill(F.substr("entity", F.length("country") + 1), F.col("digits"))))
    )
    more = F.concat(F.lit("-"), F.substr("digits", F.lit(41), 2 * longer()))
    new = F.when(F.col("kind").isin("card", "social", "phone") & (longer() > 0), F.concat(new, more)).otherwise(new)
    return rows.withColumn("new", new).drop("digest", "digits", "names", "country", "body")


def settle(identities: DataFrame, key: str, folder: str) -> DataFrame:
    """``(who, attempt)``: which of its surrogates each identity gets.

    ``identities`` has one spelling (``entity``) per ``who``. An identity moves
    to its next surrogate while a smaller one, or a real entity, has this one.
    Surrogates become longer after some attempts, so there is always a free one.
    """
    current = saved(identities.withColumn("attempt", F.lit(0)), f"{folder}/attempt-0")
    turn = 0
    while True:
        named = with_surrogates(recognise(current.drop("who")), key).select("who", F.col("new").alias("entity"))
        named = recognise(named.withColumnRenamed("who", "old")).select(F.col("old"), F.col("who").alias("new"))
        shared = named.groupBy("new").agg(F.min("old").alias("first"), F.count("*").alias("n")).where("n > 1")
        real = current.select(F.col("who").alias("new"), F.lit(True).alias("real"))
        taken = named.join(shared, "new", "left").join(real, "new", "left").where("real or old <> first")
        moves = saved(taken.select(F.col("old").alias("who"), F.lit(1).alias("more")), f"{folder}/moves-{turn}")
        if moves.isEmpty():
            return current.select("who", "attempt")
        turn += 1
        moved = current.join(moves, "who", "left").withColumn("attempt", F.col("attempt") + F.coalesce("more", F.lit(0)))
        current = saved(moved.select("who", "entity", "attempt"), f"{folder}/attempt-{turn}")


def replace_personal_data(docs: DataFrame, key: str, folder: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: id, the rewritten text and ``n_replaced``.

    A text without personal data stays as it is; a null text stays null with 0.
    Within a run, equal entities get equal surrogates and different ones
    different surrogates, in all documents. The same ``key`` gives the same
    surrogates again, but for entities that had to give way to others. Keep
    ``key`` secret: with it, guesses at an original can be confirmed.
    """
    source = docs.select(F.col(id_col).alias("doc"), F.col(text_col).cast("string").alias("text"))
    found = F.regexp_extract_all("text", F.lit(ANY), F.lit(0))
    mentions = saved(source.select("doc", F.explode(F.array_distinct(found)).alias("entity")), f"{folder}/mentions")
    spellings = saved(recognise(mentions.select("entity").distinct()), f"{folder}/spellings")
    attempts = settle(spellings.groupBy("who").agg(F.min("entity").alias("entity")), key, folder)
    renamed = saved(with_surrogates(spellings.join(attempts, "who"), key).select("entity", "new"), f"{folder}/surrogates")
    per_doc = mentions.join(renamed, "entity").groupBy("doc")
    per_doc = per_doc.agg(F.map_from_entries(F.collect_set(F.struct("entity", "new"))).alias("renamed"))

    rows = source.join(per_doc, "doc", "left")
    rows = rows.withColumn("found", F.when(F.col("renamed").isNotNull(), found))
    new = F.transform("found", lambda e: F.try_element_at("renamed", e))
    text = F.array_join(F.zip_with(F.split("text", ANY), new, lambda part, n: F.concat(part, F.coalesce(n, F.lit("")))), "")
    return rows.select(
        F.col("doc").alias(id_col),
        F.when(F.size("found") > 0, text).otherwise(F.col("text")).alias(text_col),
        F.greatest(F.coalesce(F.size("found"), F.lit(0)), F.lit(0)).cast("long").alias("n_replaced"),
    )
