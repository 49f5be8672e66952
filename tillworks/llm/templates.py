"""Convert texts to templates: token sequences with numbers, names and units as typed slots."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    get,
    isnotnull,
    left,
    lit,
    lower,
    regexp_extract_all,
    right,
    size,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from tillworks.llm.expressions import let

# Token codes for the slot types. Any other token is encoded as the hash of its lowercase form.
NUMBER, NAME, UNIT = 1, 2, 3

# Matches a word, a number including its separators, or a unit symbol.
TOKEN_PATTERN = r"[\p{L}\p{M}]+|[0-9]+(?:[.,][0-9]+)*+|[\p{Sc}%°]"

# Spelled-out English numbers.
NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen
    sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety
    hundred thousand million billion dozen
""".split()

# Units of currency, percentage, temperature, length, mass, volume, time and speed.
UNIT_WORDS = """
    $ € £ ¥ ₽ usd eur dollar dollars euro euros cent cents % percent
    ° degree degrees celsius fahrenheit kelvin
    mm cm m km millimeter millimeters centimeter centimeters meter meters metre metres kilometer
    kilometers kilometre kilometres inch inches ft foot feet yard yards mile miles
    mg g kg gram grams kilogram kilograms ton tons tonne tonnes oz ounce ounces lb lbs pound pounds
    ml l liter liters litre litres cup cups pint pints quart quarts gallon gallons
    ms sec seconds min minute minutes h hr hour hours day days week weeks month months year years
    mph kph knot knots
""".split()

# English words that often start a sentence, so their capitalization does not indicate a name.
SENTENCE_OPENERS = """
    a after an and as at before but by each every find for from he her his how i if in it its of on
    she so that the their then there these they this to we what when where which while who why with
    you
""".split()


def build_template(text: Column) -> Column:
    """Tokenize a text into a struct (words, codes) of lowercase tokens and their token codes.

    A word is a name if its first letter is uppercase, its last is not, and it is not a common
    sentence opener. All-uppercase and all-lowercase texts therefore contain no names.
    Punctuation and whitespace act only as delimiters. A null text has no tokens.
    """

    def encode_tokens(tokens: Column) -> Column:
        def with_codes(words: Column) -> Column:
            return struct(
                words.alias("words"),
                zip_with(tokens, words, _token_code).alias("codes"),
            )

        return let(transform(tokens, lambda token: lower(token)), with_codes)

    tokens = regexp_extract_all(coalesce(text, lit("")), lit(TOKEN_PATTERN), 0)
    return let(tokens, encode_tokens)


def template_variants(tokens: Column) -> Column:
    """Return the template and, if different, a variant with adjacent same-type slots merged.

    The merged variant lets "Mary Ann" match "Bob". The original keeps number lists and title-case
    texts distinguishable. Each variant is a struct (words, codes, origins), where `origins` holds
    each token's start index in the original template and is null for the original itself.
    """

    def build_variants(template: Column) -> Column:
        words = template["words"]
        codes = template["codes"]

        def run_start(code: Column, index: Column) -> Column:
            return when(~is_slot(code) | ~code.eqNullSafe(get(codes, index - 1)), index)

        def with_origins(origins: Column) -> Column:
            def run_text(start: Column, run_index: Column) -> Column:
                length = coalesce(get(origins, run_index + 1), size(words)) - start
                run = array_join(F.slice(words, start + 1, length), " ")
                return when(length == 1, get(words, start)).otherwise(run)

            original = make_variant(words, codes, lit(None).cast("array<int>"))
            run_codes = transform(origins, lambda start: get(codes, start))
            merged = make_variant(transform(origins, run_text), run_codes, origins)
            has_runs = size(origins) < size(words)
            return when(has_runs, array(original, merged)).otherwise(array(original))

        return let(F.filter(transform(codes, run_start), isnotnull), with_origins)

    def make_variant(words: Column, codes: Column, origins: Column) -> Column:
        return struct(
            words.alias("words"), codes.alias("codes"), origins.alias("origins")
        )

    return let(tokens, build_variants)


def is_slot(code: Column) -> Column:
    return code.between(NUMBER, UNIT)


def _token_code(token: Column, word: Column) -> Column:
    one = lit(1)
    is_name = (
        (token != word)
        & ~word.startswith(left(token, one))
        & word.endswith(right(token, one))
        & ~word.isin(SENTENCE_OPENERS)
    )
    starts_with_digit = (word < ":") & (word >= "0")
    return (
        when(starts_with_digit | word.isin(NUMBER_WORDS), NUMBER)
        .when(word.isin(UNIT_WORDS), UNIT)
        .when(is_name, NAME)
        .otherwise(xxhash64(word))
    )
