"""Regex patterns, validators and keyword lists for PII detection.

Patterns use Java regex syntax. Quantifiers are possessive and matches start only at the boundary of
a run of same-class characters, so matching takes linear time and little stack for any text length.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


def keyword_pattern(words: str) -> str:
    """Build a case-insensitive, whole-word regex for any of the space-separated ``words``."""
    return rf"(?<!\p{{L}})(?iu:{'|'.join(words.split())})(?!\p{{L}})"


# Context keywords that precede each PII kind, in English, Dutch, French, German and Spanish.
CUES = {
    "email": "e-?mail mail mailto contact write reach courriel correo kontakt",
    "ip": "ip host client login connected visitor user",
    "card": "card visa mastercard amex credit debit kaart carte karte kreditkarte tarjeta",
    "phone": "phone tel telephone call mobile cell fax whatsapp gsm telefoon téléphone telefon "
    "teléfono móvil",
    "iban": "iban account bank transfer rekening compte konto cuenta",
    "ssn": "ssn social taxpayer",
    "secret": "token secret password passwd key apikey bearer wachtwoord passwort contraseña",
    "birthdate": "born birth birthday birthdate dob geboren geboortedatum née? naissance nacid[oa]",
    "address": "address lives? living resides? deliver ship adres woont adresse habite wohnt "
    "dirección vive",
    "name": "name named dear mr mrs ms miss dr prof regards sincerely signed patient naam mevrouw "
    "nom mme monsieur madame herr frau nombre sra? señora?",
}
KINDS = tuple(CUES)

# Context keywords that precede non-personal identifiers, such as version or order numbers.
COUNTER_CUES = (
    "version release build order invoice serial sku isbn doi commit checksum hash sha md5 model "
    "section chapter figure published updated bestelling commande bestellung pedido"
)

# Gazetteers.
_GIVEN_NAMES = (
    "ahmed alice ana anna antonio barbara carlos carmen charles claire daniel david elena "
    "elizabeth emily emma fatima françois hans isabel jan jane james javier jean jennifer john "
    "josé juan julia jürgen laura linda lucas luis maria marie mary michael mohamed olivia paul "
    "peter pierre pieter priya richard robert sarah sophie stefan susan thomas ursula wei william "
    "wolfgang yuki"
)
_FAMILY_NAMES = (
    "becker bernard brown chen davis doe dubois durand fernández fischer garcía garcia gonzález "
    "janssens johnson jones khan kim lee lópez maes martin martínez meyer miller moreau müller "
    "nguyen patel peeters pérez rodríguez sánchez schmidt schneider singh smith taylor wang weber "
    "williams wilson"
)
_INSTITUTIONS = (
    "agency airport association avenue bank church city college commons company corporation "
    "council county department foundation hospital hotel inc institute kingdom licen[cs]e ltd "
    "ministry museum park prize public republic road saint school square states street university"
)
_MAIL_PROVIDERS = (
    "aol gmail gmx hotmail icloud orange outlook proton skynet telenet yahoo"
)
_ROLE_MAILBOXES = (
    "admin contact help info no-?reply office postmaster sales support webmaster"
)
_STREET_TYPES = "Avenue|Ave|Boulevard|Blvd|Court|Drive|Lane|Place|Road|Rd|Street|St|Way"
_KEY_PREFIXES = "AIza|AKIA|ASIA|eyJ|gh[opsu]_|glpat-|hf_|[rs]k_live_|sk-|xox[abps]-"
_CARD_ISSUERS = "2[2-7]|3[04-8]|4|5[1-5]|6[025]"
_CALLING_CODES = "1|2[07]|3[0-49]|4[013-9]|5[1-8]|6[0-6]|7|8[1246]|9[0-58]"
_IBAN_COUNTRIES = "AT|BE|CH|DE|DK|ES|FI|FR|GB|IE|IT|LU|NL|NO|PL|PT|SE"
_LOCAL_NETWORKS = r"(?:0|10|127|169\.254|172\.(?:1[6-9]|2[0-9]|3[01])|192\.168|255)\."
_TOLL_FREE_NUMBERS = r"^(?:\+?1\D{0,2})?\(?0?8(?:00|33|44|55|66|77|88)"

# Capitalised words that can precede a name but are not part of it.
_TITLES = (
    "Dr|Frau|Herr|Madame|Mevrouw|Miss|Mme|Monsieur|Mr|Mrs|Ms|Prof|Señor|Señora|Sr|Sra"
)
_SENTENCE_STARTERS = "And|Ask|But|By|Call|Contact|Dear|For|From|Hello|Hi|In|Patient|Thanks|The|To|When|With"

_OCTET = "(?:0|[1-9][0-9]{0,2})"
_HEX = "[0-9A-Fa-f]"
_CAPITALISED = r"\p{Lu}\p{Ll}++(?:-\p{Lu}\p{Ll}++)?+"
_AT = r" ?[\[(]at[\])] ?"
_DOT = r"(?:\.| ?[\[(]dot[\])] ?)"


def _extract_digits(span: Column) -> Column:
    return F.regexp_replace(span, "[^0-9]", "")


def _has_valid_octets(span: Column) -> Column:
    octets = F.split(span, r"\.")
    return F.forall(
        octets, lambda octet: F.coalesce(octet.try_cast("int") <= 255, F.lit(False))
    )


def _passes_luhn(span: Column) -> Column:
    def to_luhn_value(digit: Column, i: Column) -> Column:
        doubled = F.translate(digit, "0123456789", "0246813579")
        return F.when(i % 2 == 1, doubled).otherwise(digit).cast("int")

    values = F.transform(F.split(F.reverse(_extract_digits(span)), ""), to_luhn_value)
    checksum = F.aggregate(values, F.lit(0), lambda acc, value: acc + value)
    return F.length(_extract_digits(span)).between(14, 19) & (checksum % 10 == 0)


def _has_valid_phone_length(span: Column) -> Column:
    return F.length(_extract_digits(span)).between(10, 15)


def _passes_mod_97(span: Column) -> Column:
    def update_remainder(remainder: Column, char: Column) -> Column:
        return F.concat(remainder.cast("string"), F.conv(char, 36, 10)).cast("int") % 97

    rotated = F.regexp_replace(F.replace(span, F.lit(" ")), "^(.{4})(.*)", "$2$1")
    return F.aggregate(F.split(rotated, ""), F.lit(0), update_remainder) == 1


@dataclass(frozen=True)
class PiiPattern:
    """Detection rules for one PII format. A labeling function abstains if its field is unset.

    Attributes:
        kind: One of ``KINDS``.
        pattern: Regex whose leftmost non-overlapping matches are the candidate spans.
        needs: Prefilter substrings. If set, the regex only runs on texts containing one of them.
        well_formed: Regex for a span in the standard format.
        check: Validator for a span's value ranges or check digits.
        known: Regex for gazetteer entries that indicate PII.
        public: Regex for gazetteer entries that indicate a public or non-personal value.
        is_certain: Whether a span is always treated as PII unless it fails ``check``.
    """

    kind: str
    pattern: str
    needs: tuple[str, ...] = ()
    well_formed: str | None = None
    check: Callable[[Column], Column] | None = None
    known: str | None = None
    public: str | None = None
    is_certain: bool = False


TEXT_PATTERNS = (
    PiiPattern(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        needs=("@",),
        well_formed=r"[A-Za-z0-9][^@]{0,63}@.*\.[A-Za-z]{2,24}",
        known=f"@{keyword_pattern(_MAIL_PROVIDERS)}",
        public=f"^{keyword_pattern(_ROLE_MAILBOXES)}@",
        is_certain=True,
    ),
    PiiPattern(
        "email",
        rf"(?<![\w.+-])[\w.+-]++{_AT}[\w-]++(?:{_DOT}[\w-]++)++",
        needs=("[at]", "(at)"),
        well_formed=r".*\W[A-Za-z]{2,24}",
        known=keyword_pattern(_MAIL_PROVIDERS),
        public=f"^{keyword_pattern(_ROLE_MAILBOXES)}",
    ),
    PiiPattern(
        "name",
        rf"(?=\p{{Lu}})(?<![\p{{L}}\p{{N}}])(?:(?={_CAPITALISED} \p{{Lu}})"
        rf"(?!(?:{_TITLES}|{_SENTENCE_STARTERS}) ){_CAPITALISED}(?: {_CAPITALISED}){{1,2}}"
        rf"|(?<=\p{{Lu}}\p{{Ll}}{{1,7}}\.? )(?<=(?:{_TITLES})\.? ){_CAPITALISED})",
        known=f"^{keyword_pattern(_GIVEN_NAMES)}|{keyword_pattern(_FAMILY_NAMES)}$",
        public=keyword_pattern(_INSTITUTIONS),
    ),
)

# These patterns only run on texts that contain a digit.
NUMERIC_PATTERNS = (
    PiiPattern(
        "ip",
        r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
        well_formed=rf"{_OCTET}(?:\.{_OCTET}){{3}}",
        check=_has_valid_octets,
        public=f"^{_LOCAL_NETWORKS}",
        is_certain=True,
    ),
    PiiPattern(
        "card",
        r"[0-9](?:[ -]?[0-9]){11,}+",
        well_formed=r"\d{4}([ -])(?:\d{4}\1\d{4}\1\d{4}|\d{6}\1\d{4,5})",
        check=_passes_luhn,
        known=f"^(?:{_CARD_ISSUERS})",
        is_certain=True,
    ),
    PiiPattern(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        needs=("+",),
        well_formed=r"\+\d{1,3}[ .-]?(?:\(\d{1,4}\))?(?:[ .-]?\d){7,12}",
        check=_has_valid_phone_length,
        known=rf"^\+(?:{_CALLING_CODES})(?:\D{{0,2}}\d){{7}}",
        public=_TOLL_FREE_NUMBERS,
        is_certain=True,
    ),
    PiiPattern(
        "phone",
        r"(?=[(\d])(?<![\w+])(?:\(\d{2,4}\) ?|\d{2,4}[ ./-])\d{2,4}(?:[ .-]\d{2,4}){1,3}(?!\d)",
        well_formed=r"(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[.-]\d{4}|0[1-9](?:[ ./-]?\d){7,9}",
        public=_TOLL_FREE_NUMBERS,
    ),
    PiiPattern(
        "ip",
        rf"(?<![\w:]){_HEX}{{1,4}}+(?:::?{_HEX}{{1,4}}+){{2,7}}+",
        needs=(":",),
        well_formed=r"(?:\w+:){7}\w+|.*::.*",
        known=rf"^2{_HEX}{{3}}:",
        public="^(?i:f[c-f])",
    ),
    PiiPattern(
        "iban",
        r"[A-Z](?<!\w.)[A-Z]\d\d(?: ?[A-Z\d]{4}){2,7}+(?: ?[A-Z\d]{1,3}(?!\w))?",
        check=_passes_mod_97,
        known=f"^(?:{_IBAN_COUNTRIES})",
    ),
    PiiPattern(
        "ssn",
        r"\d(?<![\d-].)\d\d-\d\d-\d{4}(?!-?\d)",
        needs=("-",),
        well_formed=r"(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}",
    ),
    PiiPattern(
        "secret",
        r"(?<![\w-])(?=[\w-]{20})(?=[A-Za-z_-]*+\d)(?=[\d_-]*+[A-Za-z])[\w-]++",
        known=f"^(?:{_KEY_PREFIXES})",
    ),
    PiiPattern(
        "birthdate",
        r"(?=\d)(?<![\d./-])(?:\d\d?[./-]\d\d?[./-](?:19|20)\d\d|(?:19|20)\d\d-\d\d-\d\d)(?!\d)",
    ),
    PiiPattern(
        "address",
        rf"(?=[\d\p{{Lu}}])(?<![\p{{L}}\d])(?:\d{{1,5}}+(?: {_CAPITALISED}){{2,4}}+"
        r"|\p{Lu}\p{Ll}++(?<=straat|laan|plein|straße|strasse|weg|platz) \d{1,4}+[a-z]?+)",
        known=rf" (?:{_STREET_TYPES})$|\p{{Ll}} \d",
    ),
)
