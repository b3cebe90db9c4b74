"""PII candidate patterns, and the regex, gazetteer and context labelers that vote on each candidate.

Patterns use possessive quantifiers and match only at the start of a run, so that long runs of
letters or digits cause neither quadratic backtracking nor deep recursion.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from curbline.llm.expressions import let, array_sum

Labeler = Callable[[Column], Column]
FOR, ABSTAIN, AGAINST = 1, 0, -1

# Common English, German, French and Spanish given names.
GIVEN_NAMES = """
    alejandro alice amanda ana andreas andrew anna anne anthony antonio barbara brian camille carlos carmen
    catherine charles christian christopher claire claudia daniel david diego elena elizabeth emily emma eric
    francisco françois george hans helen isabel isabelle jacques james jane javier jean jennifer jessica john jorge
    joseph josé juan julia jürgen karen katrin kevin klaus laura linda lisa lucía luis manuel margaret maria marie
    maría mary matthew michael michel miguel monika nancy nathalie nicolas olivia pablo patricia paul pedro peter
    petra philippe pierre richard robert sabine sandra sarah sophie stefan steven susan thomas ursula william
    wolfgang
""".split()

# Words indicating that a capitalized phrase names an organization, place or document rather than a person.
INSTITUTION_WORDS = """
    agreement airport avenue bank college commons company corporation foundation general hospital institute library
    licence license museum public road school street university
""".split()

# Street types and German street name suffixes.
STREET_WORDS = "avenida|avenue|ave|blvd|boulevard|calle|chemin|drive|lane|paseo|plaza|rd|road|rue|st|street"
STREET_ENDINGS = "allee|gasse|platz|strasse|straße|weg"

# Personal email providers and role-based mailbox names.
MAIL_PROVIDERS = (
    "aol|gmail|gmx|hotmail|icloud|orange|outlook|proton|protonmail|web|yahoo"
)
ROLE_MAILBOXES = "abuse|admin|contact|info|no-?reply|postmaster|sales|support|webmaster"

# Prefixes of the major card networks, calling codes of large countries, and IBAN country codes.
CARD_ISSUERS = "2[2-7]|3[04-8]|4|5[1-5]|6[0245]"
CALLING_CODES = "1|3[1-49]|4[13469]|5[245]|61|8[16]|91"
IBAN_COUNTRIES = "AT|BE|CH|DE|DK|ES|FI|FR|GB|IE|IT|LU|NL|NO|PL|PT|SE"

_PHONE_CUES = "call|cell|fax|mobile|móvil|phone|tel|telefon|teléfono|téléphone"
_MAIL_CUES = "contact|correo|courriel|e-?mail|kontakt|mailto|write to"
_CATALOGUE_CUES = "build|invoice|isbn|order|part|release|serial|sku|version"


@dataclass(frozen=True)
class PiiKind:
    """Detection rules for one kind of PII.

    ``pattern`` extracts candidates from texts that match the cheaper ``hint`` prefilter. ``regex`` and
    ``gazetteer`` vote on the matched text, and ``cues`` are keywords that typically precede it. For a
    base kind, the regex vote alone determines whether a candidate is reported.
    """

    name: str
    hint: str
    pattern: str
    regex: Labeler
    gazetteer: Labeler
    cues: str
    is_base: bool = False

    def context(self, preceding_text: Column) -> Column:
        """Vote on a candidate based on the few words preceding it."""
        return _vote(
            preceding_text.rlike(
                rf"(?iu)(?<!\p{{L}})(?:{self.cues})(?:\P{{L}}+\p{{L}}+){{0,2}}\P{{L}}*$"
            ),
            preceding_text.rlike(
                rf"(?iu)(?<!\p{{L}})(?:{_CATALOGUE_CUES})(?: no| number)?\P{{L}}*$"
            ),
        )


def _vote(is_positive: Column, is_negative: Column | bool = False) -> Column:
    return F.when(is_positive, FOR).when(F.lit(is_negative), AGAINST).otherwise(ABSTAIN)


def _regex_labeler(positive_regex: str, negative_regex: str | None = None) -> Labeler:
    return lambda value: _vote(
        value.rlike(positive_regex),
        negative_regex is not None and value.rlike(negative_regex),
    )


def _validator_labeler(validator: Callable[[Column], Column]) -> Labeler:
    return lambda value: _vote(validator(value), True)


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_ip(value: Column) -> Column:
    return F.forall(F.split(value, r"\."), lambda octet: octet.cast("double") <= 255)


def _is_card(value: Column) -> Column:
    """Check that the value has 14 to 19 digits and a valid Luhn checksum."""

    def luhn_term(digit: Column, index: Column) -> Column:
        product = digit.cast("int") * (index % 2 + 1)
        return F.when(product > 9, product - 9).otherwise(product)

    return let(
        F.reverse(F.regexp_extract_all(value, F.lit("[0-9]"), 0)),
        lambda digits: F.size(digits).between(14, 19)
        & (array_sum(F.transform(digits, luhn_term)) % 10 == 0),
    )


def _is_iban(value: Column) -> Column:
    """Validate the IBAN checksum: move the first four characters to the end, map letters to 10-35, expect 1 mod 97."""
    rotated = F.concat(F.substr(value, F.lit(5)), F.left(value, F.lit(4)))
    numbers = F.transform(
        F.regexp_extract_all(rotated, F.lit(r"\w"), 0),
        lambda char: F.conv(char, 36, 10).cast("int"),
    )
    return (
        F.aggregate(
            numbers,
            F.lit(0),
            lambda acc, n: (acc * F.when(n > 9, 100).otherwise(10) + n) % 97,
        )
        == 1
    )


def _vote_on_name(value: Column) -> Column:
    def vote(tokens: Column) -> Column:
        is_institution = F.exists(tokens, lambda token: token.isin(INSTITUTION_WORDS))
        return _vote(
            ~is_institution & F.exists(tokens, lambda token: token.isin(GIVEN_NAMES)),
            is_institution,
        )

    return let(F.split(F.lower(value), "[ -]"), vote)


_MAILBOX = "[A-Za-z0-9._%+-]"
_NAME = r"\p{Lu}\p{Ll}{1,20}+"
_TITLE = r"(?:Dr|Frau|Herr|Mme|Mr|Mrs|Ms|Prof|Sr|Sra)\.?"
_vote_on_mailbox = _regex_labeler(
    rf"(?i)^(?!(?:{ROLE_MAILBOXES})\b).*[@\]) ](?:{MAIL_PROVIDERS})\b",
    rf"(?i)^(?:{ROLE_MAILBOXES})\b",
)

KINDS = (
    PiiKind(
        "email",
        hint="@",
        pattern=rf"(?:\G|(?<!{_MAILBOX})){_MAILBOX}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        regex=lambda value: F.lit(FOR),
        gazetteer=_vote_on_mailbox,
        cues=_MAIL_CUES,
        is_base=True,
    ),
    PiiKind(
        "ip",
        hint="[0-9]",
        pattern=r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        regex=_validator_labeler(_is_ip),
        gazetteer=_regex_labeler(
            r"^(?!(?:0|10|127|169\.254|172\.(?:1[6-9]|2\d|3[01])|192\.168)\.)", "^"
        ),
        cues="address|client|host|ip|login",
        is_base=True,
    ),
    PiiKind(
        "card",
        hint="[0-9]",
        pattern=r"[0-9](?:[ -]?[0-9]){11,}+",
        regex=_validator_labeler(_is_card),
        gazetteer=_regex_labeler(f"^(?:{CARD_ISSUERS})", "^"),
        cues="amex|card|carte|karte|kreditkarte|mastercard|tarjeta|visa",
        is_base=True,
    ),
    PiiKind(
        "phone",
        hint="[0-9]",
        pattern=r"\+[0-9][ ().0-9-]+[0-9]",
        regex=_validator_labeler(
            lambda value: F.length(_digits(value)).between(10, 15)
        ),
        gazetteer=_regex_labeler(rf"^\+(?:{CALLING_CODES})", r"^\+0"),
        cues=_PHONE_CUES,
        is_base=True,
    ),
    PiiKind(
        "local_phone",
        hint="[0-9]",
        pattern=r"(?=[(0-9])(?<![\w+(])(?<![0-9)][ .-])(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}(?![ .-]?\d)",
        regex=_regex_labeler(r"^\([2-9]\d\d\)|^[2-9]\d\d([.-])\d{3}\1"),
        gazetteer=lambda value: _vote(
            F.lit(False), value.rlike(r"^\(?(?:[01]|8(?:00|33|44|55|66|77|88))")
        ),
        cues=_PHONE_CUES,
    ),
    PiiKind(
        "national_id",
        hint="[0-9]",
        pattern=r"(?=\d)(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-])",
        regex=_regex_labeler(r"^\d{3}-(?!00)\d\d-(?!0000)", "^"),
        gazetteer=lambda value: _vote(F.lit(False), value.rlike("^(?:000|666|9)")),
        cues="social security|ssn|tax id",
    ),
    PiiKind(
        "iban",
        hint="[0-9]",
        pattern=r"(?=[A-Z])(?<!\w)[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?!\w)",
        regex=_validator_labeler(_is_iban),
        gazetteer=lambda value: _vote(
            F.lit(False), ~value.rlike(f"^(?:{IBAN_COUNTRIES})")
        ),
        cues="account|compte|cuenta|iban|konto",
    ),
    PiiKind(
        "birth_date",
        hint="[0-9]",
        pattern=r"(?=\d)(?<![\w./-])(?:\d\d?[./]\d\d?[./](?:19|20)\d\d|(?:19|20)\d\d-\d\d-\d\d)(?!\w)",
        regex=lambda value: F.lit(ABSTAIN),
        gazetteer=lambda value: F.lit(ABSTAIN),
        cues="birth|birthday|born|dob|geboren|nacida|nacido|née?",
    ),
    PiiKind(
        "address",
        hint="[0-9]",
        pattern=(
            rf"(?=[\d\p{{Lu}}])(?<![\p{{L}}\d.-])(?:\d{{1,5}},? (?:{_NAME} ){{1,3}}(?i:{STREET_WORDS})"
            rf"|\d{{1,5}},? (?i:avenue|boulevard|chemin|rue)(?: d[eu]s?| l[ae])*+(?: {_NAME}){{1,3}}"
            rf"|(?:(?:Avenida|Calle|Paseo|Plaza)(?: del?| la)*+(?: {_NAME}){{1,3}},?"
            rf"|\p{{Lu}}\p{{Ll}}{{2,20}}(?:{STREET_ENDINGS})) \d{{1,4}})(?![\p{{L}}\d])"
        ),
        regex=lambda value: F.lit(ABSTAIN),
        gazetteer=_regex_labeler(
            rf"(?iu)(?:^| )(?!st$|rd$)(?:{STREET_WORDS})(?: |$)|(?:{STREET_ENDINGS}) "
        ),
        cues="address|adresse|dirección|habite|lives|vive|wohnt",
    ),
    PiiKind(
        "spelled_email",
        hint=r"[\[(]",
        pattern=(
            rf"(?<!{_MAILBOX}){_MAILBOX}++ ?[\[(](?i:at)[\])] ?"
            r"[A-Za-z0-9-]++(?:(?:\.| ?[\[(](?i:dot)[\])] ?)[A-Za-z0-9-]++)++"
        ),
        regex=_regex_labeler(r"[.\])] ?[A-Za-z]{2,}$"),
        gazetteer=_vote_on_mailbox,
        cues=_MAIL_CUES,
    ),
    PiiKind(
        "person",
        hint=r"\p{Lu}",
        pattern=rf"(?=\p{{Lu}})(?<!\p{{L}})(?:{_TITLE}|{_NAME})(?:[ -]{_NAME}){{1,3}}(?!\p{{L}})",
        regex=_regex_labeler(f"^{_TITLE} "),
        gazetteer=_vote_on_name,
        cues="dear|me llamo|m'appelle|name|nombre|patient|regards|signed|sincerely",
    ),
)
