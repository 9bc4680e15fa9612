"""Surrogates for personal data.

E-mail addresses, phone numbers, card and bank account numbers (IBAN), US social
security numbers, IP addresses, secret keys and the names after a title are
replaced by made-up values of the same kind:

* The same value gets the same surrogate in every document, also where it is
  written with other separators or in other case (names: each word for itself,
  so "Mrs Anna Berg" and "Ms Berg" stay one person).
* A name found after a title is replaced wherever the document says it, with a
  title or without: "Berg" and "Anna Berg" get the names that "Mrs Anna Berg" got.
* Different values get different surrogates, and no surrogate is a value that
  occurs in the corpus. Both are checked over all documents; where a candidate
  fails, the next one is tried.
* A surrogate keeps the separators, length and case of what it replaces; card and
  account numbers keep their checksum's remainder, and a name its script and
  gender. IPv6 addresses are written in full.
* Names are also found after words that introduce or sign ("my name is", "Best regards,").
* Surrogates depend on a secret key. They lie where no real ones are: reserved
  mail domains and addresses, area codes, card and social security numbers that
  start with a digit never issued. There are about 250 million reserved IPv4
  addresses; a corpus with more different ones ends in an error. Account numbers have a bank code of zeros or X.

Everything is built from Spark's own functions. Only documents with a match move
in a shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickspark.llm.tables import Scratch, free_names

#: Titles by gender, in the spellings of several languages; "given" are those of either.
TITLES = {
    "woman": ["Mrs", "MRS", "Ms", "Miss", "MISS", "Frau", "FRAU", "Madame", "Mme", "Señora", "Sra", "Dra", "Госпожа", "госпожа", "г-жа"],
    "man": ["Mr", "MR", "Herrn", "Herr", "HERR", "Monsieur", "Señor", "Sr", "Господин", "господин", "г-н"],
    "given": ["Mx", "Dr", "DR", "Doctor", "Doktor", "Professor", "Prof", "PROF", "Доктор", "доктор", "Профессор", "профессор"],
}
#: Words before a name that tell no gender, as titles do not that both have.
INTRODUCTIONS = [
    "my name is", "My name is", "mein Name ist", "Mein Name ist", "ich heiße", "Ich heiße", "je m'appelle", "Je m'appelle",
    "me llamo", "Me llamo", "меня зовут", "Меня зовут", "Best regards,", "Kind regards,", "Regards,", "Sincerely,", "Yours,", "Grüßen", "Grüßen,", "Cordialement,",
    "Saludos,", "Atentamente,",
]
TITLES["given"] += INTRODUCTIONS
#: Words that start a sentence after an abbreviation ("Ocean Dr. The house") and are no names.
NO_NAMES = (
    "The This That These Those There Then They An And As At But By For From He Her His How If In It Its My No Not Of On Or Our She So To We "
    "What When Where Which Who Why With You Your Der Die Das Ein Eine Er Sie Es Wir Ich Und Aber Im Am El La Los Las Un Una En Y Pero Le Les "
    "Une Il Elle Nous Vous Et Mais Он Она Они Это Мы Вы Но На По За Из От До"
).split()
#: Lower-case words inside names; they stay as they are.
PARTICLES = "van von der den de del della di da do dos du la le ten ter zu zum bin ibn al el y".split()
#: Syllables of made-up names, and endings by gender, for each script.
SYLLABLES = {
    "latin": ["ba", "ce", "di", "fo", "ga", "he", "ji", "ko", "la", "me", "ni", "po", "ra", "se", "ti", "vo"],
    "cyrillic": ["ба", "ве", "ги", "до", "жа", "зе", "ки", "ло", "ма", "не", "пи", "ро", "са", "те", "фи", "хо"],
}
ENDINGS = {
    "latin": {"woman": "na", "man": "ren", "given": "lin", "surname": "sten"},
    "cyrillic": {"woman": "на", "man": "рен", "given": "лин", "surname": "стен"},
}

_TITLE = {g: r"(?<![\p{L}\p{N}])(?:" + "|".join(t) + r")(?:\.\s{0,2}|\s{1,2})" for g, t in TITLES.items()}
_ANY_TITLE = r"(?<![\p{L}\p{N}])(?:" + "|".join(t for titles in TITLES.values() for t in titles) + r")(?:\.\s{0,2}|\s{1,2})"
#: One word of a name; hyphens stand between words. Repetitions of groups are bounded: Java needs stack for each.
_WORD = r"(?<![\p{L}\p{M}\p{N}])\p{Lu}(?:['’]\p{Lu})?[\p{L}\p{M}]+"
_NAME = rf"(?:\p{{Lu}}\. ?){{0,3}}(?:(?:{'|'.join(PARTICLES)})[ -]){{0,3}}(?!(?:{'|'.join(NO_NAMES)})(?!\p{{L}})){_WORD}(?:-{_WORD}){{0,9}}"
#: Titles and the up to four names after them.
TITLED = rf"(?:{_ANY_TITLE}){{1,5}}+{_NAME}(?: {_NAME}){{0,3}}"
#: Countries by the length of their account numbers.
IBAN_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "LY PT ST",
    26: "IS TR", 27: "BI DJ FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HN HU LB NI PL SV", 29: "BR EG PS QA UA",
    30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU",
}
_IBAN = "(?:" + "|".join(
    rf"(?:{'|'.join(countries.split())})\d\d(?:[ -]?[0-9A-Z]){{{length - 4}}}" for length, countries in IBAN_LENGTHS.items()
) + ")"
_SSN = r"\d{3}(?:-\d\d-|\x20\d\d\x20)\d{4}"
_GROUP = "[0-9A-Fa-f]{1,4}"
#: In full, or shortened by "::" where it starts like an address of one machine.
_IPV6 = (
    rf"(?:(?:{_GROUP}:){{7}}{_GROUP}"
    rf"|(?=(?:[23][0-9A-Fa-f]{{3}}|[Ff][CcDd][0-9A-Fa-f]{{2}}|[Ff][Ee][89ABab][0-9A-Fa-f]):){_GROUP}(?::{_GROUP}){{0,6}}::(?:{_GROUP}(?::{_GROUP}){{0,5}})?)"
)
_OCTET = r"(?:25[0-5]|2[0-4]\d|1?\d?\d)"
_PATTERNS = [
    r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]++@(?:[\p{L}\p{N}-]++\.){1,126}\p{L}{2,}",
    rf"(?<![\d.]){_OCTET}(?:\.{_OCTET}){{3}}(?!\.?\d)",
    r"(?<![\p{L}\p{N}])(?:(?=[a-f]{0,99}\d)[0-9a-f]{32,}|(?=[A-F]{0,99}\d)[0-9A-F]{32,}|AKIA(?=[A-Z]{0,15}\d)[0-9A-Z]{16}"
    r"|gh[a-z]_(?=[A-Za-z]{0,35}\d)[0-9A-Za-z]{36}|sk-(?=[A-Za-z]{0,99}\d)[0-9A-Za-z]{20,})(?![\p{L}\p{N}])",
    rf"(?<![\p{{L}}\p{{N}}]){_IBAN}(?![\p{{L}}\p{{N}}])",
    rf"(?<![\p{{L}}\p{{N}}:.]){_IPV6}(?![\p{{L}}\p{{N}}:]|\.\d)",
    r"(?<![\d.-])\d{4}(?:[ -]?\d{4}){2}[ -]?\d{1,7}(?!\d)",
    r"(?<![\d.-])\d{4}([ -])\d{6}\1\d{4,5}(?!\d)",
    rf"(?<![\p{{L}}\p{{N}}.+-]){_SSN}(?![\p{{L}}\p{{N}}]|[.-]\d)",
    r"(?<![\p{L}\p{N}+])(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[ .-]\d{4}(?!\d)",
    r"(?<![\p{L}\p{N}+.,])(?:\+?1 )?[2-9]\d\d \d{3}[ -]\d{4}(?![\p{L}\p{N}]|[.,]\d)",
    r"(?<![\p{L}\p{N}+])\+\d{1,3}(?:[ .-]?\d{2,4}){3,4}(?!\d)",
    r"(?<![\p{L}\p{N}+.,/-])0\d{2,4}([ -])\d{3,4}(?:\2\d{3,4})(?![\p{L}\p{N}]|[.,/-]\d)",
]
#: All personal data but names.
ENTITY = "|".join(_PATTERNS)
#: Each holds one of these; most texts have none, which is quick to see.
_NEEDED = "[0-9@]|::"
#: The places between two characters.
_BETWEEN = r"(?<=.)(?=.)"
#: Candidates tried for one value before the operator gives up.
ATTEMPTS = 30


#: Kinds that are written with separators, which do not count.
_SPACED = ("card", "phone", "iban", "ssn")


def _digits(value: Column) -> Column:
    """Digits, and the capitals of account numbers."""
    return F.regexp_replace(value, "[^0-9A-Z]", "")


def _kind(match: Column) -> Column:
    n = F.length(_digits(match))
    return (
        F.when(match.contains("@"), "email")
        .when(match.rlike(rf"^{_OCTET}(?:\.{_OCTET}){{3}}$"), "ip")
        .when(match.rlike(f"^{_IPV6}$"), "ipv6")
        .when(match.rlike(f"^{_IBAN}$"), "iban")
        .when(match.rlike(f"^{_SSN}$"), "ssn")
        .when(match.rlike(r"^[\d -]+$") & (n >= 13) & (n <= 19), "card")
        .when(match.rlike(r"^[+(\d][\d ().-]+$"), "phone")
        .otherwise("secret")
    )


def _value(match: Column, kind: Column) -> Column:
    """What a match names, in one spelling."""
    halves = F.split(F.lower(match), "::", -1)
    groups = lambda half: F.filter(F.split(half, ":"), lambda g: g != "")
    left, right = groups(halves[0]), F.coalesce(groups(F.get(halves, F.lit(1))), F.array().cast("array<string>"))
    full = F.concat(left, F.array_repeat(F.lit("0"), 8 - F.size(left) - F.size(right)), right)
    address = F.array_join(F.transform(full, lambda g: F.regexp_replace(g, "^0+(?=.)", "")), ":")
    return (
        F.when(kind == "email", F.lower(match)).when(kind.isin(*_SPACED), _digits(match))
        .when(kind == "ipv6", address).otherwise(match)
    )


def _spoken(word: Column) -> Column:
    """A word of a name in one spelling."""
    return F.lower(F.translate(word, "’", "'"))


def _names(text: Column) -> Column:
    """The words of all names after titles, as (match, role).

    The role is ``surname``, or for other names the gender that the title tells.
    """

    def words(phrase: Column) -> Column:
        titles = F.regexp_extract(phrase, f"^(?:{_ANY_TITLE})+", 0)
        name = F.substring(phrase, F.length(titles) + 1, F.length(phrase))
        gender = F.when(titles.rlike(_TITLE["woman"]), "woman").when(titles.rlike(_TITLE["man"]), "man").otherwise("given")
        found = F.regexp_extract_all(name, F.lit(_WORD), 0)
        last = F.size(found) - F.size(F.regexp_extract_all(F.substring_index(name, " ", -1), F.lit(_WORD), 0))
        return F.transform(found, lambda word, i: F.struct(
            _spoken(word).alias("match"), F.when(i >= last, "surname").otherwise(gender).alias("role")
        ))

    return F.flatten(F.transform(F.regexp_extract_all(text, F.lit(TITLED), 0), words))


def _remainder(digits: Column) -> Column:
    """Sum of the Luhn checksum, modulo 10."""
    doubled = lambda d, i: F.when(i % 2 == 0, d).when(d > 4, 2 * d - 9).otherwise(2 * d)
    each = F.transform(F.split(F.reverse(digits), _BETWEEN), lambda d, i: doubled(d.try_cast("int"), i))
    return F.aggregate(each, F.lit(0), lambda a, b: a + b) % 10


def _remainder_97(account: Column) -> Column:
    """Remainder of an account number's checksum, letters read as 10 to 35."""
    turned = F.concat(F.substring(account, F.lit(5), F.length(account)), F.substring(account, 1, 4))
    return F.aggregate(F.split(turned, _BETWEEN), F.lit(0), lambda rest, c: (
        F.when(c.rlike("[0-9]"), rest * 10 + c.try_cast("int")).otherwise(rest * 100 + F.ascii(c) - 55) % 97
    ))


def _candidate(values: DataFrame, key: str, attempt: int) -> DataFrame:
    """``kind``, ``value`` and a made-up ``surrogate``, another one for each attempt."""
    said = F.concat_ws("|", F.lit(key), "kind", "value", F.lit(str(attempt)))
    drawn = values.select("kind", "value", F.concat(F.sha2(said, 512), F.sha2(F.concat(said, F.lit("|")), 512)).alias("stream"))
    kind, value, stream = (F.col(c) for c in drawn.columns)
    at = lambda i: F.conv(F.substring(stream, F.pmod(2 * i, F.lit(254)) + 1, F.lit(2)), 16, 10).cast("int")
    pick = lambda letters, i: F.substring(F.lit(letters), at(i) % len(letters) + 1, F.lit(1))
    shaped = lambda digits: F.array_join(F.transform(F.split(value, _BETWEEN), lambda c, i: (
        F.when(c.rlike("[0-9]"), pick("0123456789", i))
        .when(c.rlike("[a-f]") & digits, pick("abcdef", i)).when(c.rlike("[A-F]") & digits, pick("ABCDEF", i))
        .when(c.rlike(r"\p{Lu}"), pick("ABCDEFGHIJKLMNOPQRSTUVWXYZ", i))
        .when(c.rlike(r"\p{L}"), pick("abcdefghijklmnopqrstuvwxyz", i)).otherwise(c)
    )), "")
    text = shaped(F.lit(False))
    mail = F.concat(F.substring_index(text, "@", 1), F.lit("@m"), F.substring(stream, 1, 8), F.lit(".example.com"))
    address = F.concat_ws(".", (240 + at(F.lit(1)) % 15).cast("string"), *[at(F.lit(i)).cast("string") for i in (2, 3, 4)])
    home = F.greatest(F.length(value) - 10, F.lit(0))  # digits of the country code
    phone = F.concat(F.substring(value, F.lit(1), home), pick("01", F.lit(90)), F.substring(text, home + 2, F.length(value)))
    card = F.concat(F.lit("0"), F.substring(text, F.lit(2), F.length(value) - 2))
    check = F.pmod(_remainder(value) - _remainder(F.concat(card, F.lit("0"))), F.lit(10)).cast("string")
    social = F.concat(F.lit("9"), F.substring(text, 2, 2), pick("01234", F.lit(90)), F.substring(text, 5, 5))
    bank = F.translate(F.regexp_replace(F.substring(value, 5, 4), "[A-Z]", "X"), "123456789", "0" * 9)
    country, account = F.substring(value, 1, 2), F.concat(bank, F.substring(text, F.lit(9), F.length(value)))
    checked = F.pmod(_remainder_97(value) - _remainder_97(F.concat(country, F.lit("00"), account)), F.lit(97))
    iban = F.concat(country, F.lpad((checked + F.when(checked < 2, 97).otherwise(0)).cast("string"), 2, "0"), account)
    machine = F.concat(F.lit("2001:db8"), *[F.concat(F.lit(":"), F.substring(stream, 4 * i + 1, 4)) for i in range(6)])
    prefix = F.regexp_extract(value, "^(AKIA|gh[a-z]_|sk-)", 1)
    secret = F.concat(prefix, F.substring(shaped(~value.rlike("[g-zG-Z]")), F.length(prefix) + 1, F.length(value)))

    def name(script: str) -> Column:
        sounds = F.array(*[F.lit(s) for s in SYLLABLES[script]])
        body = [F.element_at(sounds, at(F.lit(i)) % len(SYLLABLES[script]) + 1) for i in range(3 + attempt)]
        endings = F.create_map(*[F.lit(x) for pair in ENDINGS[script].items() for x in pair])
        return F.concat(*body, endings[kind])

    person = F.when(value.rlike(r"^\p{IsCyrillic}"), name("cyrillic")).otherwise(name("latin"))
    made = (
        F.when(kind == "email", mail).when(kind == "ip", address).when(kind == "phone", phone)
        .when(kind == "card", F.concat(card, check)).when(kind == "secret", secret)
        .when(kind == "ssn", social).when(kind == "iban", iban).when(kind == "ipv6", machine).otherwise(person)
    )
    return drawn.select("kind", "value", made.alias("surrogate"))


def assign(values: DataFrame, key: str, scratch: Scratch) -> DataFrame:
    """``kind``, ``value`` and ``surrogate`` for each distinct ``kind`` and ``value``.

    Surrogates of a kind are distinct, and none is one of the values.
    """
    waiting, given = values, None
    for attempt in range(ATTEMPTS):
        tried = _candidate(waiting, key, attempt)
        won = tried.groupBy("kind", "surrogate").agg(F.min("value").alias("value"))
        real = values.select("kind", F.col("value").alias("surrogate"))
        won = won.join(real, ["kind", "surrogate"], "left_anti")
        if given is not None:
            won = won.join(given, ["kind", "surrogate"], "left_anti")
        won = scratch.cut(won.select("kind", "value", "surrogate"), f"surrogates-{attempt}")
        given = won if given is None else given.unionByName(won)
        waiting = scratch.cut(waiting.join(won, ["kind", "value"], "left_anti"), f"waiting-{attempt}")
        if waiting.isEmpty():
            return given
    raise RuntimeError("no free surrogates are left in some format")


def _written(match: Column, kind: Column, found: Column) -> Column:
    """The surrogate ``found`` for the value of a match, in the spelling of the match."""
    digits = F.array_join(F.transform(F.split(match, _BETWEEN), lambda c, i: F.when(
        c.rlike("[0-9A-Z]"), F.substring(found, F.length(_digits(F.substring(match, F.lit(1), i + 1))), F.lit(1))
    ).otherwise(c)), "")
    return (
        F.when(kind.isin(*_SPACED), digits)
        .when((kind == "email") & (F.upper(match) == match), F.upper(found))
        .otherwise(found)
    )


def _joined(pieces: Column, between: Column) -> Column:
    """The pieces of a split text with the texts that go between them."""
    return F.array_join(F.zip_with(pieces, between, lambda piece, new: F.concat(piece, F.coalesce(new, F.lit("")))), "")


def _renamed(text: Column, known: Column) -> Column:
    """``text`` with surrogates for the words of names that ``known`` has, in their case."""

    def new(word: Column) -> Column:
        name = known[_spoken(word)]
        return F.when(name.isNull(), word).when(F.upper(word) == word, F.upper(name)).otherwise(F.initcap(name))

    return _joined(F.split(text, _WORD, -1), F.transform(F.regexp_extract_all(text, F.lit(_WORD), 0), new))


def replace_personal_data(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with surrogates in ``text`` and their number in ``n_replaced``.

    ``key`` is the secret that the surrogates depend on. Each word of a name
    counts as one. Null texts stay null. Rows that repeat a doc_id, or have none,
    are treated each by its own text. A column ``n_replaced`` of ``docs`` is replaced.
    """
    scratch = Scratch(docs.sparkSession, "surrogates")
    docs = docs.withColumn("n_replaced", F.lit(0).cast("long"))
    id_, of_, hash_, known_, named_, found_, pieces_ = free_names(
        docs, "known_id", "known_of", "text_hash", "known", "has_names", "found", "pieces"
    )
    text = F.col("text")
    has = F.coalesce((text.rlike(_NEEDED) & text.rlike(ENTITY)) | text.rlike(TITLED), F.lit(False))
    texts = docs.where(has).select(F.col("doc_id").alias("_id"), F.xxhash64("text").alias("_hash"), "text")
    others = F.transform(F.regexp_extract_all("text", F.lit(ENTITY), 0), lambda m: F.struct(m.alias("match"), F.lit("").alias("role")))
    matches = texts.select("_id", "_hash", F.explode(F.concat(others, _names(text))).alias("of")).select("_id", "_hash", "of.*")
    role = F.col("role")
    # A document gives each name one role: a first name stays one where it stands alone.
    told = F.coalesce(F.max(F.when(role.isin("woman", "man"), role)), F.max(F.when(role == "given", role)), F.max(role))
    matches = scratch.cut(matches.groupBy("_id", "_hash", "match").agg(told.alias("role")), "matches")
    # After a title of either gender, a first name has the gender that it mostly has elsewhere.
    genders = matches.where(role.isin("woman", "man")).groupBy("match").agg(F.mode("role", True).alias("gender"))
    kind = F.when(role == "", _kind(F.col("match"))).when(role == "given", F.coalesce("gender", role)).otherwise(role)
    named = matches.select("match", "role").distinct().join(genders, "match", "left").select("match", "role", kind.alias("kind"))
    named = scratch.cut(named.withColumn("value", _value(F.col("match"), F.col("kind"))), "named")
    given = assign(scratch.cut(named.select("kind", "value").distinct(), "values"), key, scratch)
    spelled = named.join(given, ["kind", "value"]).select(
        "match", "role", _written(F.col("match"), F.col("kind"), F.col("surrogate")).alias("written")
    )
    known = matches.join(scratch.cut(spelled, "written"), ["match", "role"]).groupBy(F.col("_id").alias(id_), F.col("_hash").alias(of_)).agg(
        F.map_from_entries(F.collect_list(F.struct("match", "written"))).alias(known_), F.max(role != "").alias(named_)
    )

    rows = docs.where(has).withColumn(hash_, F.xxhash64("text"))
    joined = rows.join(known, rows["doc_id"].eqNullSafe(known[id_]) & (rows[hash_] == known[of_]))
    joined = joined.withColumns({found_: F.regexp_extract_all("text", F.lit(ENTITY), 0), pieces_: F.split("text", ENTITY, -1)})
    names = F.filter(
        F.flatten(F.transform(pieces_, lambda piece: F.regexp_extract_all(piece, F.lit(_WORD), 0))),
        lambda word: F.col(known_)[_spoken(word)].isNotNull(),
    )
    pieces = F.when(F.col(named_), F.transform(pieces_, lambda piece: _renamed(piece, F.col(known_)))).otherwise(F.col(pieces_))
    changed = joined.withColumns({
        "text": _joined(pieces, F.transform(found_, lambda match: F.col(known_)[match])),
        "n_replaced": (F.size(found_) + F.when(F.col(named_), F.size(names)).otherwise(0)).cast("long"),
    })
    return docs.where(~has).unionByName(changed.select(*docs.columns))
