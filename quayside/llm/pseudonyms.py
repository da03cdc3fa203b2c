"""Format-preserving pseudonyms for personal numbers, dates and addresses, as SQL expressions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROUNDS = 8

# What may be personal. Order matters where two could start at the same character.
PATTERNS = {
    "email": r"(?<![\w.+-])[\w.+-]++@[\w-]++(?:[.][\w-]++)+",
    "secret": r"(?<!\w)(?:(?=[0-9]*+[a-f])(?=[a-f]*+[0-9])[0-9a-f]{16,128}|AKIA[0-9A-Z]{16})(?!\w)",
    "phone": r"(?<![\w+])(?:[+][0-9]{1,3}[ .-]?)?(?:[(][0-9]{3}[)] ?|[0-9]{3}[-.])[0-9]{3}[ .-][0-9]{4}(?!\w)",
    "ip": r"(?<![\w.])[0-9]{1,3}(?:[.][0-9]{1,3}){3}(?![\w]|[.][0-9])",
    "iso_date": r"(?<![\w-])[0-9]{4}-[0-9]{2}-[0-9]{2}(?![\w-])",
    "day_first_date": r"(?<![\w./])[0-9]{2}([./])[0-9]{2}\1[0-9]{4}(?![\w/])",
    "number": r"(?<![\w])[0-9](?:[ -]?[0-9]){8,18}(?![\w])",
}
# Every match holds a digit or an "@"; texts without either are passed through.
GATE = "[0-9@]"

# The Gregorian calendar repeats after 400 years = 146,097 days = 189 * 773.
FIRST_DAY = "date'1800-01-01'"


def _feistel(a: str, b: str, size_a: str, size_b: str, tweak: str) -> str:
    """Keyed permutation of the pairs (a, b) with 0 <= a < size_a and 0 <= b < size_b:
    in turn, a keyed hash of one half is added to the other."""
    mix = "cast(conv(substring(sha2(concat_ws('|', secret_key, {tweak}, r, {half}), 256), 1, 14), 16, 10) as bigint)"
    return f"""aggregate(sequence(1, {ROUNDS}), named_struct('a', cast({a} as bigint), 'b', cast({b} as bigint)),
        (s, r) -> if(r % 2 = 1,
          named_struct('a', (s.a + {mix.format(tweak=tweak, half='s.b')}) % cast({size_a} as bigint), 'b', s.b),
          named_struct('a', s.a, 'b', (s.b + {mix.format(tweak=tweak, half='s.a')}) % cast({size_b} as bigint))))"""


def _digits(value: str) -> str:
    """Permute a string of 2 to 19 digits among the strings of its length."""
    left, right = f"cast(length({value}) / 2 as int)", f"(length({value}) - cast(length({value}) / 2 as int))"
    halves = _feistel(f"substring({value}, 1, {left})", f"substring({value}, {left} + 1)",
                      f"power(10, {left})", f"power(10, {right})", f"length({value})")
    return f"transform(array({halves}), h -> concat(lpad(h.a, {left}, '0'), lpad(h.b, {right}, '0')))[0]"


def _laid_out(template: str, digits: str) -> str:
    """Put ``digits`` in the places of the template's digits."""
    return f"""array_join(transform(sequence(1, length({template})), i -> if(substring({template}, i, 1) rlike '[0-9]',
        substring({digits}, length(regexp_replace(substring({template}, 1, i), '[^0-9]', '')), 1),
        substring({template}, i, 1))), '')"""


def _number(m: str) -> str:
    """A number that passes the Luhn check is permuted among those that do."""
    d = f"regexp_replace({m}, '[^0-9]', '')"
    body = _digits("substring(d, 1, length(d) - 1)")
    return f"""transform(array({d}), d -> if(luhn_check(d),
        transform(array({body}), p -> {_laid_out(m, "concat(p, filter(sequence(0, 9), c -> luhn_check(concat(p, c)))[0])")})[0],
        transform(array({_digits('d')}), p -> {_laid_out(m, 'p')})[0]))[0]"""


def _phone(m: str) -> str:
    """The country code stays."""
    head = f"regexp_extract({m}, '^[+][0-9]{{1,3}}', 0)"
    rest = f"substring({m}, length({head}) + 1)"
    new = _digits("regexp_replace(t, '[^0-9]', '')")
    return f"concat({head}, transform(array({rest}), t -> transform(array({new}), p -> {_laid_out('t', 'p')})[0])[0])"


def _date(m: str, fmt: str) -> str:
    """A real date becomes another one of the same 400 years; other digits are permuted freely."""
    day = f"datediff(try_to_date({m}, '{fmt}'), {FIRST_DAY})"
    moved = _feistel("floor(n / 773)", "n % 773", "189", "773", "'date'")
    other = f"transform(array({_digits(f"regexp_replace({m}, '[^0-9]', '')")}), p -> {_laid_out(m, 'p')})[0]"
    return f"""transform(array({day}), n -> if(n between 0 and 146096,
        transform(array({moved}), h -> date_format(date_add({FIRST_DAY}, cast(h.a * 773 + h.b as int)), '{fmt}'))[0],
        {other}))[0]"""


def _ip(m: str) -> str:
    part = "cast(o[{}] as bigint)".format
    moved = _feistel(f"{part(0)} * 256 + {part(1)}", f"{part(2)} * 256 + {part(3)}", "65536", "65536", "'ip'")
    return f"""transform(array(split({m}, '[.]')), o -> if(exists(o, x -> cast(x as int) > 255), {m},
        transform(array({moved}), h -> concat_ws('.', floor(h.a / 256), h.a % 256, floor(h.b / 256), h.b % 256))[0]))[0]"""


def _replacement(m: str) -> str:
    hashed = f"sha2(concat_ws('|', secret_key, lower({m})), 512)"
    sql_pattern = {k: "r'^(?:" + p + ")$'" for k, p in PATTERNS.items()}
    return f"""case
        when contains({m}, '@') then concat('u', substring({hashed}, 1, 16), '@example.invalid')
        when {m} rlike {sql_pattern['secret']} then substring({hashed}, 1, length({m}))
        when {m} rlike {sql_pattern['phone']} then {_phone(m)}
        when {m} rlike {sql_pattern['ip']} then {_ip(m)}
        when {m} rlike {sql_pattern['iso_date']} then {_date(m, 'yyyy-MM-dd')}
        when {m} rlike {sql_pattern['day_first_date']} and contains({m}, '.') then {_date(m, 'dd.MM.yyyy')}
        when {m} rlike {sql_pattern['day_first_date']} then {_date(m, 'dd/MM/yyyy')}
        else {_number(m)} end"""


def pseudonymise(docs: DataFrame, secret_key: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Replace personal values in whole texts: ``(id_col, text, n_replaced)`` per input row.

    Card, account and phone numbers, dates and IPv4 addresses are permuted under
    ``secret_key`` within their format: card numbers keep a right check digit, dates stay
    dates, and separators stay where they are. E-mail addresses and hexadecimal secrets
    become keyed hashes. Equal values get equal pseudonyms in every document, also when
    they are written with other separators. Null texts stay null, other columns are ignored.
    """
    personal = "r'" + "|".join(f"(?:{p})" for p in PATTERNS.values()).replace(r"\1", "[./]") + "'"
    found = docs.select(F.col(id_col), F.col(text_col).alias("text"), F.lit(secret_key).alias("secret_key")).select(
        id_col, "text", "secret_key",
        F.expr(f"if(text rlike '{GATE}', regexp_extract_all(text, {personal}, 0), cast(array() as array<string>))")
        .alias("found"))
    rebuilt = f"""if(size(found) > 0, array_join(zip_with(split(text, {personal}, -1), found,
        (gap, m) -> concat(gap, if(m is null, '', {_replacement('m')}))), ''), text)"""
    return found.select(id_col, F.expr(rebuilt).alias("text"),
                        F.expr("cast(coalesce(size(found), 0) as bigint)").alias("n_replaced"))
