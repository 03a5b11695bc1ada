"""Column expressions for Korean road-name addresses.

All of these are native Spark expressions (regular expressions, ``concat``,
map lookups), so they run inside whole-stage code generation on every
executor; no Python runs per row.
"""

from __future__ import annotations

from collections.abc import Mapping
from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

# Short province names and the form the address search expects.  These are
# the sixteen the resolution jobs have always expanded; 세종, 서울시 and full
# names are deliberately absent and pass through unchanged, and 제주 becomes
# 제주도 (not the official 제주특별자치도).
PROVINCE_NAMES: dict[str, str] = {
    "서울": "서울특별시",
    "부산": "부산광역시",
    "대구": "대구광역시",
    "인천": "인천광역시",
    "광주": "광주광역시",
    "대전": "대전광역시",
    "울산": "울산광역시",
    "경기": "경기도",
    "강원": "강원도",
    "제주": "제주도",
    "충북": "충청북도",
    "충남": "충청남도",
    "전북": "전라북도",
    "전남": "전라남도",
    "경북": "경상북도",
    "경남": "경상남도",
}

# A road-name address: the syllable 로 or 길, one ASCII space, an ASCII digit.
ELIGIBLE_PATTERN = "(로|길) [0-9]"

# The part of a cleaned address that the search key keeps: road name (Hangul
# syllables or ASCII digits) ending in 로 or 길, a space and the building
# number with an optional sub-number.  The bracket class also admits a literal
# '|', and the number admits any Unicode decimal digit.
ROAD_NUMBER_PATTERN = r"([가-힣0-9]+[로|길] [\p{Nd}-]+)"

# Characters that text stripping treats as white space (Unicode White_Space
# plus the four ASCII information separators).
_WS = (r"\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
       r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}")
STRIP_PATTERN = f"^[{_WS}]+|[{_WS}]+$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_eligible(address: str | Column) -> Column:
    """True when the raw text looks like a road-name address with a number.

    The test runs on the raw text (no trimming, no Unicode normalisation), and
    a null address is not eligible.
    """
    a = _col(address)
    return F.coalesce(a.rlike(ELIGIBLE_PATTERN), F.lit(False))


def first_token(text: str | Column) -> Column:
    """Text before the first ASCII space, stripped of Unicode white space."""
    token = F.substring_index(_col(text), " ", 1)
    return F.regexp_replace(token, STRIP_PATTERN, "")


def province_map(names: Mapping[str, str] | None = None) -> Column:
    """The province lookup as a literal map column."""
    names = PROVINCE_NAMES if names is None else names
    return F.create_map(*[F.lit(x) for x in chain.from_iterable(names.items())])


def expand_province(token: str | Column, names: Mapping[str, str] | None = None) -> Column:
    """Expand an abbreviated province; any other token is returned unchanged."""
    t = _col(token)
    return F.coalesce(F.try_element_at(province_map(names), t), t)


def tighten_hyphens(address: str | Column) -> Column:
    """Replace ' -' by '-', then '- ' by '-', one pass each."""
    return F.replace(F.replace(_col(address), F.lit(" -"), F.lit("-")), F.lit("- "), F.lit("-"))


def road_and_number(address: str | Column) -> Column:
    """The leftmost road name and building number of an address, hyphens tightened; empty text if it has none."""
    return F.regexp_extract(tighten_hyphens(address), ROAD_NUMBER_PATTERN, 1)


def names_province(word: str | Column, province: str | Column) -> Column:
    """Whether ``word`` may stand for ``province``: less one final 시 or 도, its characters occur there in the same order.

    서울시 and 서울 may stand for 서울특별시, and 충북 for 충청북도 but not for 충청남도.
    """
    letters = F.split(F.regexp_replace(_col(word), "[시도]$", ""), "")

    def after(at: Column, letter: Column) -> Column:
        """The place after the next such letter; 0 once there was none."""
        found = F.position(letter, _col(province), at)
        return F.when((at > 0) & (found > 0), found + F.length(letter)).otherwise(F.lit(0))

    return F.aggregate(letters, F.lit(1), after) > 0


def address_key(address: str | Column, names: Mapping[str, str] | None = None) -> Column:
    """The normalised search key of a raw address.

    Hyphens are tightened; then the leftmost road name and number is kept and
    prefixed with the expanded province (the first token), which drops the
    district and any unit tail.  Text without a road name and number is
    returned tightened, with its province unexpanded.
    """
    tight = tighten_hyphens(address)
    match = road_and_number(address)
    expanded = expand_province(first_token(tight), names)
    return (F.when(tight.isNull(), F.lit(None).cast("string"))
            .when(match != "", F.concat(expanded, F.lit(" "), match))
            .otherwise(tight))


def registry_road(road: str | Column, main_no: str | Column, sub_no: str | Column) -> Column:
    """'road main[-sub]' of a registry entry; sub-number '0' adds no suffix, and any null part gives null."""
    sub = _col(sub_no)
    suffix = F.when(sub == "0", F.lit("")).otherwise(F.concat(F.lit("-"), sub))
    return F.concat(_col(road), F.lit(" "), _col(main_no), suffix)


def registry_key(province: str | Column, road: str | Column, main_no: str | Column,
                 sub_no: str | Column) -> Column:
    """Match key of a registry entry: 'province road main[-sub]'.

    Sub-number '0' adds no suffix.  Any null part gives a null key, which
    never matches (``concat`` propagates nulls, unlike ``concat_ws``).
    """
    return F.concat(_col(province), F.lit(" "), registry_road(road, main_no, sub_no))


def empty_to_null(c: str | Column) -> Column:
    """Empty text as null, as relational targets store it."""
    return F.nullif(_col(c), F.lit(""))
