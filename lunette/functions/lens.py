"""Column rules that standardise raw lens rows: names, materials and index cells.

The vocabularies are parameters with the catalogue's values as defaults, so a
new brand or treatment word is a configuration change, not a code change.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F

from lunette.functions.numbers import DECIMAL_PATTERN
from lunette.functions.text import WS_CLASS_BODY, strip_html


@dataclass(frozen=True)
class NameRules:
    # Base name -> product range; any other base name is STANDARD.
    ranges: dict = field(default_factory=lambda: {"Varilux": "PROGRESSIF_PREMIUM", "Eyezen": "UNIFOCAL_DIGITAL"})
    default_range: str = "STANDARD"
    # Series keywords, tried in this order as case-sensitive substrings.
    series: tuple = ("Comfort", "Physio", "Liberty", "XR", "Digitime")
    unknown: str = "INCONNU"
    # Words that flag the protection and photochromic treatments.
    protection_words: tuple = ("Eye Protect System", "Blue Natural", "UVBlue")
    photochromic_words: tuple = ("Transitions", "Trans®")
    # Variant words: short frame and adaptive fit.
    short_words: tuple = ("Short",)
    fit_words: tuple = ("Fit", "FIT")
    short_variant: str = "COURT"
    fit_variant: str = "ADAPTATIF"
    default_variant: str = "STANDARD"
    short_height: int = 11
    default_height: int = 14
    yes: str = "OUI"
    no: str = "NON"


@dataclass(frozen=True)
class MaterialRules:
    # Exact material text -> standard material; anything else is the default.
    mapping: dict = field(default_factory=lambda: {
        "ORG": "ORGANIQUE",
        "Orma": "ORGANIQUE_ORMA",
        "Ormix": "ORGANIQUE_ORMIX",
        "Stylis": "ORGANIQUE_STYLIS",
        "Lineis": "ORGANIQUE_LINEIS",
        "Airwear": "POLYCARBONATE_AIRWEAR",
    })
    default: str = "ORGANIQUE"


@dataclass(frozen=True)
class IndexRules:
    low: float = 1.4
    high: float = 1.9
    default: float = 1.5


def _lookup(mapping: dict, key: Column, default: str) -> Column:
    pairs = []
    for k, v in mapping.items():
        pairs += [F.lit(k), F.lit(v)]
    return F.coalesce(F.try_element_at(F.create_map(*pairs), key), F.lit(default))


def _contains_any(text: Column, words) -> Column:
    cond = F.lit(False)
    for w in words:
        cond = cond | text.contains(w)
    return F.coalesce(cond, F.lit(False))


def name_text(name: Column) -> Column:
    """The lens name, reduced to its text only when it holds markup."""
    return F.when(name.contains("<"), strip_html(name)).otherwise(name)


def parse_name_fields(name: Column, rules: NameRules = NameRules(), text: Column | None = None) -> dict[str, Column]:
    """Base name, range, series, variant, heights and treatment flags of one raw name.

    ``text`` is ``name_text(name)`` when the caller has already computed it in
    an earlier projection, so the markup is stripped once per row.
    """
    n = name_text(name) if text is None else text
    is_null = name.isNull()
    base = F.substring_index(n, " ", 1)
    series = F.lit(None).cast("string")
    for word in reversed(rules.series):
        series = F.when(n.contains(word), F.lit(word)).otherwise(series)
    short = _contains_any(n, rules.short_words)
    fit = _contains_any(n, rules.fit_words)
    variant = F.concat_ws("|", F.when(short, F.lit(rules.short_variant)), F.when(fit, F.lit(rules.fit_variant)))
    variant = F.when(variant == "", F.lit(rules.default_variant)).otherwise(variant)
    variant = F.when(is_null, F.lit(rules.default_variant)).otherwise(variant)
    height = F.when(variant.contains(rules.short_variant), F.lit(rules.short_height)).otherwise(
        F.lit(rules.default_height)).cast("int")

    def flag(words) -> Column:
        return F.when(_contains_any(n, words), F.lit(rules.yes)).otherwise(F.lit(rules.no))

    return {
        "nom_du_verre": F.when(is_null, F.lit(rules.unknown)).otherwise(base),
        "gamme": F.when(is_null, F.lit(rules.default_range)).otherwise(_lookup(rules.ranges, base, rules.default_range)),
        "serie": F.coalesce(series, F.lit(rules.unknown)),
        "variante": variant,
        "hauteur_min": height,
        "hauteur_max": height,
        "traitement_protection": flag(rules.protection_words),
        "traitement_photochromique": flag(rules.photochromic_words),
    }


def standardize_material(material: Column, rules: MaterialRules = MaterialRules()) -> Column:
    """Standard material name from the material cell's text."""
    return _lookup(rules.mapping, strip_html(material), rules.default)


def parse_indices(cell: Column, rules: IndexRules = IndexRules()) -> Column:
    """Valid refractive indices of a cell, in cell order, duplicates kept.

    Tokens are split on '/', '-' and white space, with decimal commas read as
    points. One token that is not a decimal number voids the whole cell. A
    null, void or empty result gives the single default value.
    """
    # Runs between separators, found by one cached pattern (a split compiles its pattern per row).
    tokens = F.regexp_extract_all(cell, F.lit(f"[^/\\-{WS_CLASS_BODY}]+"), 0)
    tokens = F.transform(tokens, lambda t: F.replace(t, F.lit(","), F.lit(".")))
    well_formed = F.forall(tokens, lambda t: t.rlike(DECIMAL_PATTERN))
    values = F.filter(F.transform(tokens, lambda t: t.try_cast("double")),
                      lambda v: (v >= rules.low) & (v <= rules.high))
    default = F.array(F.lit(rules.default))
    return F.when(cell.isNull() | ~well_formed | (F.size(values) == 0), default).otherwise(values)
