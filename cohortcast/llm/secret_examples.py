"""Synthetic files with credentials and hard negatives, used to train the built-in model."""

from functools import partial

from cohortcast.llm.spans import Example
from cohortcast.llm.synthetic import TextGenerator, annotate

_SECRET_NAMES = "password passwd pwd secret token api_key apikey access_key app_secret auth_token db_password".split()
_NON_SECRET_NAMES = "host user name version commit checksum id timeout region path trace_id sha token_count key_file".split()
_SECRET_VALUES = ("«random»", "«password»", "«branded»")
_NON_SECRET_VALUES = (
    "«word»",
    "«label»",
    "«figure»",
    "«digest»",
    "«uuid»",
    "«word».«word»",
)

_CONFIG_TEMPLATES = (
    "{NAME}={value}",
    "export {NAME}='{value}'",
    "{name}: {value}",
    '{name} = "{value}"',
    '"{name}": "{value}",',
)
_CODE_TEMPLATES = (
    '{name} = "{value}"',
    "connect(host, {name}='{value}')",
    'const {NAME} = "{value}";',
    "config['{name}'] = '{value}'",
)
_EXTRA_CONFIG_TEMPLATES = (
    "url = postgres://«word»:«password»@«label».example.com:5432/«word»",
    "Authorization: Bearer «random»",
    "Authorization: Bearer «branded»",
    "«word»: «branded»",
    "«word»_url = https://«word».example.com/«word»/«word»",
    "«name»=${«WORD»_«WORD»}",
    "«name»: <your-«word»-here>",
    '«name» = "«blank»"',
    "«name»: «blank»",
    "[«word»]",
    "# «word» the «name» «word»",
)
_EXTRA_CODE_TEMPLATES = (
    'client = Client("«branded»")',
    "curl -H 'Authorization: Bearer «random»' https://«word».example.com/«word»",
    "«word» login --password «password»",
    '«name» = os.environ["«WORD»_«WORD»"]',
    "«name» = «camel»(«word», «word»)",
    "self.«name» = «name»",
    "def «word»_«name»(«word», «name»=None):",
    "if («camel».«name» == null) { return «camel»; }",
    "class «camel»(«camel»):",
)
_PROSE_TEMPLATES = (
    *["«branded»"] * 5,
    "the password is «password»",
    "with the token «random»",
    "API key: «random»",
    '«name» = "«random»"',
    "«name»=«password»",
    "https://«word».example.com/«word»?token=«random»&page=2",
    "reset your password",
    "the secret of «word»",
    "a token is «word»",
    "commit «digest»",
    "«uuid»",
    *["«figure»"] * 4,
    "«word».«label»@«word».example.com",
    "«word»@«label».example.com",
    "«label»",
    "«camel»",
    *[""] * 4,
)


class _FileGenerator(TextGenerator):
    def setting(self, templates: tuple[str, ...]) -> str:
        name, value = map(
            self.choice,
            self.choice(
                (
                    (_SECRET_NAMES, _SECRET_VALUES),
                    (_NON_SECRET_NAMES, _NON_SECRET_VALUES),
                )
            ),
        )
        return self.choice(templates).format(name=name, NAME=name.upper(), value=value)

    def lines(
        self, templates: tuple[str, ...], extra_templates: tuple[str, ...]
    ) -> str:
        count = self.randint(1, 3)
        return "\n".join(
            (
                self.setting(templates)
                if self.random() < 0.55
                else self.choice(extra_templates)
            )
            for _ in range(count)
        )

    def armoured(self) -> str:
        pem_label = self.choice(("RSA PRIVATE KEY", "PRIVATE KEY", "CERTIFICATE"))
        body = "«key»" if "PRIVATE" in pem_label else "«public»"
        return f"-----BEGIN {pem_label}-----\n{body}\n-----END {pem_label}-----"

    def file(self) -> str:
        random_value = self.random()
        if random_value < 0.4:
            return self.surround(*self.choices(_PROSE_TEMPLATES, k=2))
        if random_value < 0.7:
            return self.lines(_CONFIG_TEMPLATES, _EXTRA_CONFIG_TEMPLATES)
        return (
            self.lines(_CODE_TEMPLATES, _EXTRA_CODE_TEMPLATES)
            if random_value < 0.94
            else self.armoured()
        )


def generate_secret_examples(count: int = 5000, seed: int = 0) -> list[Example]:
    """Generate annotated files of a few lines each. The output is deterministic for a given seed."""
    generator = _FileGenerator(seed)
    generate_pem_body = partial(
        generator.fill, "?{64}\n?{64}\n?{38}==", "?{64}\n?{64}\n?{64}\n?{23}="
    )
    factories = {
        "branded": partial(
            generator.fill,
            "AKIA!{16}",
            "ASIA!{16}",
            "ghp_*{36}",
            "sk_live_*{24}",
            "sk-*{48}",
            "glpat-*{20}",
            "xoxb-#{12}-#{12}-*{24}",
            "AIza|{35}",
            "eyJ*{33}.eyJ|{40}.|{43}",
        ),
        "random": partial(
            generator.fill,
            "&{32}",
            "&{40}",
            "&{64}",
            "*{16}",
            "*{24}",
            "*{32}",
            "*?{39}",
            "*?{21}==",
            "!{20}",
        ),
        "password": lambda: generator.fill(
            generator.word() + "##",
            generator.word().title() + "###",
            "^~#*{7}",
            "~^#*{3}_*{5}",
        ),
        "key": generate_pem_body,
        "public": generate_pem_body,
        "name": partial(generator.choice, _SECRET_NAMES),
        "blank": partial(
            generator.choice,
            ("", "changeme", "null", "TODO", "example", "********", "true"),
        ),
        "word": generator.word,
        "label": lambda: generator.fill(
            generator.word(2) + "#", generator.word() + "##", "~~#", "^^^##"
        ),
        "WORD": lambda: generator.word().upper(),
        "camel": lambda: generator.word(1)
        + "".join(generator.word(2).title() for _ in range(generator.randint(1, 5))),
        "digest": partial(generator.fill, "&{7}", "&{32}", "&{40}", "&{64}"),
        "uuid": partial(generator.fill, "&{8}-&{4}-&{4}-&{4}-&{12}"),
        "figure": partial(
            generator.fill,
            "%#",
            "%###",
            "%.#.#",
            "#{16}",
            "+1 (%##) ###-####",
            "%#.%##.#.%#",
            "20##-0%-1#",
        ),
    }
    kinds = dict.fromkeys(("branded", "random", "password", "key"), "secret")
    return [annotate(generator.file(), factories, kinds) for _ in range(count)]
