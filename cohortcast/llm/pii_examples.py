"""Made-up sentences with personal data and its look-alikes, from which the built-in model learns."""

from functools import partial

from cohortcast.llm.spans import Example
from cohortcast.llm.synthetic import TextGenerator, annotate

KINDS = (
    "email",
    "ip",
    "card",
    "phone",
    "national_id",
    "iban",
    "birth_date",
    "name",
    "address",
)

# PII phrase templates, separated by semicolons or newlines. Repeating a template increases its sampling weight.
_PII_TEMPLATES = """
    «email»; «email»; «email»; «email»; «email»; «email»,
    email: «email»; <«email»>; mailto:«email»; («email»); "«email»"
    «ip»; «ip»; «ip»; «ip»; «ip».; IP «ip»; host «ip»:8080; from «ip»,; [«ip»]
    «card»; «card»; «card»; «card»; «card»; «card».; card «card»; Visa «card»,; card number: «card»
    «phone»; «phone»; «phone»; «phone»; «phone»; «phone»; «phone»,; call «phone».; Tel. «phone»; Fax: «phone»
    phone «local»; call me at «local»; mobile: «local»; Telefon «local»
    «national_id»; «national_id»; SSN «national_id»; SSN: «plain_id»; social security number «plain_id»
    passport «passport»; passport no. «passport»; «iban»; «iban»; IBAN «iban»; IBAN: «iban»,
    born «birth_date»; born on «birth_date»,; DOB: «birth_date»; date of birth «birth_date»; geboren am «birth_date»
    Mr. «name»; Mrs «name»; Dr. «name»,; Dear «name»,; my name is «name»; Name: «name»; Frau «name»; Mme «name»
    «address»; «address»,; «address»; lives at «address»; Address: «address»; ship to «address».
"""
_NON_PII_TEMPLATES = """
    «date»; on «date»; updated «date»,; «number»; «number»; «number»; «number» «number»; «number» «word»; «number»,
    «number»; «number» «Word»; «number» «Word» «Word»; «Word» «number»; «version»; v«version»; version «four_parts»
    build «four_parts»; order «serial»; invoice no. «serial»; tracking number: «serial»; ISBN «serial»; ref #«serial»
    «hash»; «hash»; token = "«hash»"; id=«hash»; @«word»; «word» @ «number»; https://«word».com/«word»/«number»
    CC BY-SA «version»; Version «version».; call «word»; the card «word»; name «word»; born in «word»; dear «word»
    phone «word» «number»; dear. «Word»; the name of «Word»; «Word» Street; «word» st «word»; [«number», «number»]
"""
_NUMBER_FORMATS = (
    "%",
    "%#",
    "%##",
    "19##",
    "%#{4}",
    "%#{6}",
    "$%#.##",
    "%,###,###",
    "%#:##",
    "19##-20##",
    "%.#{5}",
    "%#th",
)
_MONTHS = "January February March April May June July August September October November December".split()


def _parse_phrases(templates: str) -> list[str]:
    return [
        phrase.strip()
        for line in templates.strip().splitlines()
        for phrase in line.split("; ")
    ]


def passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


class _PiiGenerator(TextGenerator):
    def email(self) -> str:
        first = self.word(self.randint(1, 6))
        last = self.word()
        local_part = self.fill(
            *(
                first + suffix
                for suffix in (
                    "",
                    f".{last}",
                    "##",
                    ".##",
                    ".#",
                    f"_{last}",
                    f".~+{last}",
                )
            )
        )
        domain = self.fill(
            last,
            f"mail.{last}",
            f"{self.word(2)}#.{last}",
            f"{last}-{self.word(2)}",
            f"{last}.co",
        )
        apply_case = self.choice([str] * 6 + [str.upper, str.capitalize])
        return apply_case(
            f"{local_part}@{domain}.{self.choice(('com', 'org', 'de', 'uk', 'info'))}"
        )

    def ip(self) -> str:
        if self.random() < 0.15:
            return self.fill(
                ":".join(["&{4}"] * 8),
                "2001:db8::&{4}:&{3}",
                "fe80::&{4}:&{4}:&{4}:&{4}",
            )
        return ".".join(
            str(self.randrange(self.choice((10, 256, 256)))) for _ in range(4)
        )

    def card(self) -> str:
        """Generate a card number. Some deliberately fail the Luhn check, since mistyped numbers are still PII."""
        number = self.fill(
            "#{16}",
            "#{16}",
            "#{16}",
            "#{4} #{4} #{4} #{4}",
            "#{4}-#{4}-#{4}-#{4}",
            "3#{3} #{6} #{5}",
        )
        digits = "".join(filter(str.isdigit, number[:-1]))
        check_digit = next(
            digit for digit in "0123456789" if passes_luhn(digits + digit)
        )
        return number[:-1] + check_digit if self.random() < 0.5 else number

    def phone(self) -> str:
        return self.fill(
            *["+1 (%##) ###-####"] * 2,
            "+1 %##-###-####",
            "+1-%##-###-####",
            "(%##) ###-####",
            "%##-###-####",
            "%##.###.####",
            "+%# %# #### ####",
            "+%# (0)%## #{6}",
            "+%#{10}",
            "0% ## ## ## ##",
            "+%# % ## ## ## ##",
        )

    def date(self) -> str:
        year = self.randint(1930, 2030)
        month = self.randint(1, 12)
        day = self.randint(1, 28)
        month_name = _MONTHS[month - 1]
        numeric_dates = (
            f"{year}-{month:02}-{day:02}",
            f"{month}/{day}/{year}",
            f"{day:02}.{month:02}.{year}",
        )
        return self.choice(
            (
                *numeric_dates,
                f"{day} {month_name} {year}",
                f"{month_name} {day}, {year}",
            )
        )

    def name(self) -> str:
        return " ".join(self.word().title() for _ in range(self.choice((1, 2, 2, 3))))

    def address(self) -> str:
        street = self.word().title()
        street_type = self.choice(
            "Street Avenue Road Lane Drive Boulevard Ave Rd".split()
        )
        street_names = (
            f"{street} {street_type}",
            f"{street} {self.word().title()} {street_type}",
            f"rue {street}",
        )
        return f"{self.fill('%', '%#', '%##', '%###')} {self.choices(street_names, (3, 1, 1))[0]}"


def generate_pii_examples(count: int = 4000, seed: int = 0) -> list[Example]:
    """Generate annotated training sentences. Output is deterministic for a given seed."""
    generator = _PiiGenerator(seed)
    value_generators = {
        "email": generator.email,
        "ip": generator.ip,
        "card": generator.card,
        "phone": generator.phone,
        "local": partial(
            generator.fill, "%##-####", "%#{9}", "0%## #{6}", "%## ### ####"
        ),
        "national_id": partial(generator.fill, "%##-##-####"),
        "plain_id": partial(generator.fill, "%#{8}", "%## ## ####"),
        "passport": partial(generator.fill, "^#{8}", "^^#{7}"),
        "iban": partial(
            generator.fill,
            "DE#{20}",
            "DE## #### #### #### #### ##",
            "GB## ^^^^ #### #### #### ##",
            "FR#{25}",
        ),
        "birth_date": generator.date,
        "name": generator.name,
        "address": generator.address,
        "date": generator.date,
        "word": generator.word,
        "Word": lambda: generator.word().title(),
        "number": partial(generator.fill, *_NUMBER_FORMATS),
        "version": partial(generator.fill, "%.#", "%.#.#", "%.##.#"),
        "four_parts": partial(generator.fill, "%.#.#.#", "%#.#.####.###"),
        "serial": partial(
            generator.fill, "%#{7}", "%#{9}", "%#{11}", "978-#-###-#####-#", "^^-#{6}"
        ),
        "hash": partial(
            generator.fill,
            "&{40}",
            "&{32}",
            "&{7}",
            "&{8}-&{4}-&{4}-&{4}-&{12}",
            "^{4}!{16}",
            "*{24}",
        ),
    }
    kind_by_placeholder = dict(zip(KINDS, KINDS)) | {
        "local": "phone",
        "plain_id": "national_id",
        "passport": "national_id",
    }
    phrases = _parse_phrases(_PII_TEMPLATES) + _parse_phrases(_NON_PII_TEMPLATES)
    sentences = (
        generator.surround(*generator.choices(phrases, k=generator.randint(1, 2)))
        for _ in range(count)
    )
    return [
        annotate(sentence, value_generators, kind_by_placeholder)
        for sentence in sentences
    ]
