"""Personal data and secrets replaced by surrogates of the same kind and format."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.llm.tables import saved

MALE = "Mr|Sir|Herr|Monsieur|Señor|господин|Господин"
FEMALE = "Mrs|Ms|Miss|Frau|Madame|Señora|госпожа|Госпожа"
#: Titles that tell no gender, and phrases after which a person gives a name.
NEUTRAL = "Dr|Doctor|Prof|Professor"
INTRODUCED = r"(?:[Mm]y name is|[Mm]ein Name ist|[Mm]e llamo|[Jj]e m['’]appelle|[Мм]еня зовут)"
TITLE = rf"(?:{MALE}|{FEMALE}|{NEUTRAL})"
#: What keys of well-known services start with.
KEY_PREFIX = r"(?:AKIA|[spr]k_(?:live|test)_|gh[opsu]_)"
#: A name without the 's of a possessive; initials may stand before it.
NAME = rf"(?!{TITLE}\b)\p{{Lu}}(?:\p{{L}}|['’-](?!s\b)(?=\p{{L}}))++"
NAMES = rf"(?:\p{{Lu}}\. )*{NAME}(?: (?:\p{{Lu}}\. )*{NAME})*"
#: Every kind starts where no word or number is under way.
ENTITY = r"(?<![\p{L}\d.+_-])(?:" + "|".join([
    r"[\p{L}\d._%+-]++@(?:[\p{L}\d-]+\.)+\p{L}{2,}",                              # e-mail address
    r"\+\d{1,3}[ .-]?\(?\d{2,4}\)?(?:[ .-]?\d{2,4}){2,3}(?!\d)",                   # phone number
    r"\(\d{3}\) ?\d{3}-\d{4}(?!\d)",
    r"\d{3}([.-])\d{3}\1\d{4}(?![\d-])",
    r"\d{1,3}(?:\.\d{1,3}){3}(?!\.?\d)",                                           # IPv4 address
    r"(?:[\da-fA-F]{1,4}:){7}[\da-fA-F]{1,4}(?![\p{L}\d:])",                         # IPv6 address
    r"(?=[a-fA-F:]*\d)(?:[\da-fA-F]{1,4}:){1,6}(?::[\da-fA-F]{1,4}){1,6}(?![\p{L}\d:])",
    r"\d{3}-\d{2}-\d{4}(?![\d-])",                                                 # social security number
    r"(?!\d{4}-\d\d-\d\d(?!\d))\d(?:[ -]?\d){12,18}(?![\p{L}\d])",                  # card number, not a date and more
    r"(?:[0-9a-f]{32,}|[0-9A-F]{32,})(?![\p{L}\d])",                               # secret token
    rf"{KEY_PREFIX}[\dA-Za-z]{{16,}}(?![\p{{L}}\d])",
    rf"{TITLE}\.? {NAMES}",                                                        # person with a title
    rf"(?=\p{{Lu}})(?<={INTRODUCED} ){NAMES}",                                      # or who gives a name
]) + ")"


def _parts(found: Column) -> Column:
    """What is replaced on its own in a match, as kind:text.  A person's given
    names and surname are apart, so that a later mention by one of them agrees."""
    words = F.split(found, " ")
    titled = found.rlike(rf"^{TITLE}\.? ")
    woman = found.rlike(rf"^(?:{FEMALE})\b") | found.rlike(rf"^(?:(?:{NEUTRAL})\.? )?(?:\p{{Lu}}\. )*\p{{Lu}}\p{{L}}*[aя](?!\p{{L}})")
    given = F.when(woman & ~found.rlike(rf"^(?:{MALE})\b"), F.lit("her:")).otherwise(F.lit("him:"))
    person = F.transform(words, lambda word, n: F.concat(
        F.when((n == 0) & titled | word.endswith("."), F.lit("title:")).when(n == F.size(words) - 1, F.lit("surname:"))
        .otherwise(given), word))
    return (F.when(titled | found.rlike(r"^\p{Lu}[^\d@]*\p{Ll}[^\d@]*$"), person)
            .when(found.contains("@"), F.array(F.concat(F.lit("email:"), found)))
            .when(found.rlike(r"^\d{1,3}(\.\d{1,3}){3}$"), F.array(F.concat(F.lit("ip:"), found)))
            .otherwise(F.array(F.concat(F.lit("code:"), found))))


def _shaped(text: Column, noise: Column, letters: str) -> Column:
    """``text`` with its digits and letters exchanged as ``noise`` (128 hex
    digits) says; upper case and all other characters stay."""
    digits = F.translate(noise, "abcdef", "274916")
    low = F.translate(noise, "0123456789abcdef", letters)
    def char(c: Column, i: Column) -> Column:
        at = i % 128 + 1
        return (F.when(c.rlike("[0-9]"), F.substring(digits, at, F.lit(1)))
                .when(c.rlike(r"\p{Lu}"), F.upper(F.substring(low, at, F.lit(1))))
                .when(c.rlike(r"\p{L}"), F.substring(low, at, F.lit(1))).otherwise(c))
    return F.array_join(F.transform(F.split(text, ""), char), "")


def _surrogate(entity: Column, attempt: Column, key: str) -> Column:
    """The replacement of a kind:text entity, the same for equal key and attempt."""
    kind, text = F.substring_index(entity, ":", 1), F.regexp_replace(entity, "^[a-z]+:", "")
    noise = lambda of: F.sha2(F.concat_ws("|", F.lit(key), of, attempt), 512)
    own = noise(entity)
    hex_letters, name_letters = "abcdefabcdefabcd", "bcdfghklmnprstvz"
    more = F.when(attempt > 0, F.translate(F.substring(own, F.lit(100), attempt), "abcdef", "274916")).otherwise(F.lit(""))
    email = F.concat(_shaped(F.substring_index(text, "@", 1), own, name_letters), more, F.lit("@"),
                     F.translate(F.substring(noise(F.substring_index(text, "@", -1)), 1, 8),
                                 "0123456789abcdef", name_letters), F.lit(".example"))
    octet = lambda n: F.conv(F.substring(own, 2 * n + 1, 2), 16, 10)
    ip = F.concat_ws(".", (octet(0).cast("int") % 223 + 1).cast("string"), octet(1), octet(2), octet(3))
    # Made-up names: consonants and vowels in turn, and an ending for the gender.
    cyrillic = text.rlike(r"\p{IsCyrillic}")
    consonants = F.when(cyrillic, F.translate(own, "0123456789abcdef", "бвгджзклмнпрстфх")) \
        .otherwise(F.translate(own, "0123456789abcdef", name_letters))
    vowels = F.when(cyrillic, F.translate(own, "0123456789abcdef", "аеиоуаеиоуаеиоуа")) \
        .otherwise(F.translate(own, "0123456789abcdef", "aeiouaeiouaeioua"))
    woman = (kind == "her") | cyrillic & text.rlike("[ая]$")
    syllables = F.array_join(F.transform(F.sequence(F.lit(1), F.lit(2) + attempt), lambda i: F.concat(
        F.substring(consonants, i, F.lit(1)), F.substring(vowels, i + 40, F.lit(1)))), "")
    name = F.initcap(F.concat(syllables, F.substring(consonants, 80, 1), F.when(~woman, F.lit(""))
                              .when(cyrillic, F.lit("а")).otherwise(F.lit("a"))))
    name = F.when((F.length(text) > 1) & (F.upper(text) == text), F.upper(name)).otherwise(name)
    kept = F.regexp_extract(text, rf"^(?:\+\d{{1,3}}(?=\D)|{KEY_PREFIX})", 0)  # a country code or the key's service
    code = F.concat(kept, _shaped(F.substring(text, F.length(kept) + 1, F.length(text)), own, hex_letters))
    return (F.when(kind == "title", text).when(kind == "email", email).when(kind == "ip", ip)
            .when(kind == "code", code).otherwise(name))


def assign_surrogates(entities: DataFrame, key: str) -> DataFrame:
    """(entity, surrogate) for distinct ``entities`` (kind:text).

    A surrogate that is itself one of the entities, or that several share, is
    drawn again for all but the first of them, until all are different.
    """
    known = saved(entities.select("entity", F.regexp_replace("entity", "^[a-z]+:", "").alias("text")), "entities")
    drawn = known.select("entity", F.lit(0).alias("attempt"))
    while True:
        drawn = saved(drawn.select("entity", "attempt", _surrogate(F.col("entity"), F.col("attempt"), key)
                                   .alias("surrogate")), "surrogates")
        open_ = drawn.where("entity not like 'title:%'")
        shared = (open_.groupBy("surrogate").agg(F.min("entity").alias("first"), F.count(F.lit(1)).alias("n"))
                  .where("n > 1").select("surrogate", "first"))
        again = (open_.join(shared, "surrogate").where("entity <> first").select("entity")
                 .union(open_.join(known.select(F.col("text").alias("surrogate")), "surrogate", "left_semi")
                        .select("entity")).distinct())
        again = saved(again.withColumn("again", F.lit(1)), "surrogates-again")
        if again.isEmpty():
            return drawn.select("entity", "surrogate")
        drawn = drawn.join(again, "entity", "left").select(
            "entity", (F.col("attempt") + F.coalesce("again", F.lit(0))).alias("attempt"))


def _without_names(text: Column, surrogates: Column) -> Column:
    """``text`` with the names in ``surrogates`` replaced where they stand without
    a title.  Long names go first, as they may hold short ones.  No surrogate is
    itself a name to replace."""
    names = F.transform(F.filter(F.map_entries(surrogates), lambda e: e["key"].rlike("^(him|her|surname):")),
                        lambda e: F.struct(F.length(F.substring_index(e["key"], ":", -1)).alias("size"),
                                           e["key"].startswith("surname:").alias("last"),
                                           F.substring_index(e["key"], ":", -1).alias("name"), e["value"].alias("new")))
    return F.aggregate(F.reverse(F.array_sort(names)), text, lambda so_far, n: F.regexp_replace(
        so_far, F.concat(F.lit(r"(?<![\p{L}\d_])"), n["name"], F.lit(r"(?![\p{L}\d_])")), n["new"]))


def replace_personal_data(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with the personal data and secrets in ``text`` replaced.

    E-mail, IPv4 and IPv6 addresses, phone, card and social security numbers,
    secret tokens, service keys and names that follow a title or "my name is", also
    where the same text repeats one of them without it, get surrogates of the same kind,
    format, script and gender, drawn with the secret ``key``.  An entity has
    one surrogate wherever it occurs, and no two share one.  Texts without
    such data, empty and NULL ones stay as they are; so do all other columns.
    """
    matches = F.regexp_extract_all("text", F.lit(ENTITY), F.lit(0))
    has = F.coalesce(F.col("text").rlike(ENTITY), F.lit(False))
    found = saved(docs.select(F.xxhash64("text").alias("_text"), matches.alias("found")).where("size(found) > 0")
                  .select("_text", F.explode(F.array_distinct(F.flatten(F.transform("found", _parts)))).alias("entity"))
                  .distinct(), "found")
    surrogates = assign_surrogates(found.select("entity").distinct(), key)
    maps = (found.join(surrogates, "entity").groupBy("_text")
            .agg(F.map_from_entries(F.collect_list(F.struct("entity", "surrogate"))).alias("_surrogates")))
    gaps = F.transform(F.split("text", ENTITY, -1), lambda gap: _without_names(gap, F.col("_surrogates")))
    replaced = F.transform(matches, lambda m: F.array_join(
        F.transform(_parts(m), lambda p: F.element_at("_surrogates", p)), " "))
    text = F.concat(gaps[0], F.array_join(F.zip_with(replaced, F.slice(gaps, 2, F.size(gaps)),
                                                     lambda r, gap: F.concat(r, gap)), ""))
    changed = (docs.where(has).join(maps, F.xxhash64("text") == F.col("_text"))
               .withColumn("text", text).select(docs.columns))
    return changed.unionByName(docs.where(~has))
