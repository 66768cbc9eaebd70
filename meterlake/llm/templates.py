"""A compiler for chat templates written in a small, sandboxed, Jinja-like language.

    {{ expression }}                                    outputs a value
    {% if ... %} {% elif ... %} {% else %} {% endif %}
    {% for message in messages %} ... {% endfor %}      required exactly once, at the top level
    {% generation %} ... {% endgeneration %}            marks text a model is trained to generate
    {# comment #}

A ``-`` just inside a tag delimiter strips the adjacent whitespace. Expressions support strings,
integers, ``true``, ``false``, custom constants, ``or and not == != < <= > >= in ~ + - %``,
the filters ``trim lower upper length``, and custom filters. The loop also exposes ``message.role``,
``message.content`` and ``loop.index``, ``index0``, ``first``, ``last`` and ``length``.

No other names are available, and there are no calls, attribute lookups or assignments, so templates
cannot access Python objects and rendering is linear in the conversation length. The source is
parsed into an abstract syntax tree (AST), constant-folded and compiled to closures.
"""

import ast
import operator
import re
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass, field

Value = str | int | bool

_FILTERS = {"trim": str.strip, "lower": str.lower, "upper": str.upper, "length": len}
_LOOP_VARIABLES = (
    "message.role",
    "message.content",
    "loop.index0",
    "loop.index",
    "loop.first",
    "loop.last",
    "loop.length",
)
# Precedence and implementation of each operator.
_NOT_PRECEDENCE = 3
_OPERATORS = {
    "or": (1, None),
    "and": (2, None),
    "==": (4, operator.eq),
    "!=": (4, operator.ne),
    "<": (4, operator.lt),
    "<=": (4, operator.le),
    ">": (4, operator.gt),
    ">=": (4, operator.ge),
    "in": (4, lambda item, container: item in container),
    "~": (5, lambda left, right: f"{left}{right}"),
    "+": (6, operator.add),
    "-": (6, operator.sub),
    "%": (7, lambda left, right: operator.index(left) % right),
}
_STRING_PATTERN = r"""(?:"(?:[^"\\]|\\.)*"|'(?:[^'\\]|\\.)*')"""
_TAG_PATTERN = re.compile(
    rf"\{{#.*?#\}}|\{{([{{%])(-?)((?:{_STRING_PATTERN}|[^\"'])*?)(-?)([}}%])\}}",
    re.DOTALL,
)
_TOKEN_PATTERN = re.compile(rf"{_STRING_PATTERN}|[\w.]+|[=!<>]=|\S")


class TemplateError(ValueError):
    """Raised when a template is malformed or references something outside the sandbox."""


@dataclass(frozen=True)
class Constant:
    value: Value


@dataclass(frozen=True)
class Variable:
    slot: int


@dataclass(frozen=True)
class Apply:
    function: Callable
    operands: tuple


@dataclass(frozen=True)
class Conditional:
    """An ``if`` statement, or a short-circuiting ``and`` or ``or`` expression."""

    test: object
    then: object
    otherwise: object


@dataclass(frozen=True)
class Write:
    expression: object


@dataclass(frozen=True)
class Block:
    statements: tuple


@dataclass(frozen=True)
class Generation:
    body: Block


@dataclass
class RenderBuffer:
    """Accumulates rendered text and its generation spans, as half-open code point ranges."""

    parts: list[str] = field(default_factory=list)
    spans: list[tuple[int, int]] = field(default_factory=list)
    length: int = 0
    variables: tuple = ()


class Template:
    """A compiled template. ``blocks`` holds the folded ASTs before, inside and after its loop."""

    def __init__(
        self,
        source: str,
        constants: Mapping[str, Value] | None = None,
        filters: Mapping[str, Callable[[str], str]] | None = None,
    ):
        constants = {"true": True, "false": False, **(constants or {})}
        if not all(isinstance(value, Value) for value in constants.values()):
            raise TemplateError("constants must be strings, integers or booleans")
        parser = _Parser(source, constants, {**_FILTERS, **(filters or {})})
        self.blocks = tuple(map(fold, parser.template()))
        self._opening, self._turn, self._closing = map(generate, self.blocks)

    def render(
        self, messages: Iterable[tuple[str, str]], start: int, total: int
    ) -> tuple[str, list[tuple[int, int]]]:
        """Render ``(role, content)`` pairs and return the text and its generation spans.

        ``messages`` begins at index ``start`` of a conversation with ``total`` messages.
        Concatenating the output of consecutive chunks gives the full rendered conversation.
        """
        buffer, loop_index = RenderBuffer(), start
        if start == 0:
            self._opening(buffer)
        for loop_index, (role, content) in enumerate(messages, start + 1):
            buffer.variables = (
                role,
                content,
                loop_index - 1,
                loop_index,
                loop_index == 1,
                loop_index == total,
                total,
            )
            self._turn(buffer)
        if loop_index == total:
            self._closing(buffer)
        return "".join(buffer.parts), buffer.spans


def fold(node):
    """Fold constant expressions, eliminate dead branches and merge adjacent literal text."""
    match node:
        case Apply(function, operands):
            operands = tuple(map(fold, operands))
            if not all(isinstance(operand, Constant) for operand in operands):
                return Apply(function, operands)
            try:
                return Constant(function(*(operand.value for operand in operands)))
            except (TypeError, ZeroDivisionError) as error:
                raise TemplateError(f"a constant expression fails: {error}") from error
        case Conditional(test, then, otherwise):
            if isinstance(test := fold(test), Constant):
                return fold(then if test.value else otherwise)
            return Conditional(test, fold(then), fold(otherwise))
        case Write(expression):
            return Write(fold(expression))
        case Generation(body):
            return Generation(fold(body))
        case Block(statements):
            simplified = []
            for folded in map(fold, statements):
                for statement in (
                    folded.statements if isinstance(folded, Block) else [folded]
                ):
                    match simplified[-1:], statement:
                        case _, Write(Constant("")):
                            pass
                        case [Write(Constant(previous))], Write(Constant(current)):
                            simplified[-1] = Write(Constant(f"{previous}{current}"))
                        case _:
                            simplified.append(statement)
            return Block(tuple(simplified))
    return node


def generate(node) -> Callable[[RenderBuffer], object]:
    """Compile an expression or statement node to a closure that takes a ``RenderBuffer``."""
    match node:
        case Constant(value):
            return lambda buffer: value
        case Variable(slot):
            return lambda buffer: buffer.variables[slot]
        case Apply(function, (operand,)):
            evaluate_operand = generate(operand)
            return lambda buffer: function(evaluate_operand(buffer))
        case Apply(function, operands):
            left, right = map(generate, operands)
            return lambda buffer: function(left(buffer), right(buffer))
        case Conditional():
            test, then, otherwise = map(
                generate, (node.test, node.then, node.otherwise)
            )
            return lambda buffer: then(buffer) if test(buffer) else otherwise(buffer)
        case Block(statements):
            steps = tuple(map(generate, statements))

            def run(buffer: RenderBuffer) -> None:
                for step in steps:
                    step(buffer)

        case Write(expression):
            evaluate = generate(expression)

            def run(buffer: RenderBuffer) -> None:
                buffer.parts.append(text := str(evaluate(buffer)))
                buffer.length += len(text)

        case Generation(body):
            write_body = generate(body)

            def run(buffer: RenderBuffer) -> None:
                start = buffer.length
                write_body(buffer)
                buffer.spans.append((start, buffer.length))

    return run


def _lex(source: str) -> Iterator[str | Constant]:
    """Yield literal text as ``Constant`` nodes, and tag delimiters and tokens as strings."""
    position, strip_leading = 0, False
    for tag in [*_TAG_PATTERN.finditer(source), None]:
        opener, strip_before, code, strip_after, closer = (
            tag.groups() if tag else [None] * 5
        )
        text = source[position : tag and tag.start()]
        if re.search(r"\{[{%#]", text):
            raise TemplateError(f"a tag isn't closed in {text!r}")
        text = text.lstrip() if strip_leading else text
        yield Constant(text.rstrip() if strip_before else text)
        if opener:
            yield from ("{" + opener, *_TOKEN_PATTERN.findall(code), closer + "}")
        position = tag and tag.end()
        strip_leading = strip_after


class _Parser:
    _END = "the end of the template"

    def __init__(self, source: str, constants: Mapping, filters: Mapping):
        self.pending = [*_lex(source), "{%", self._END][::-1]
        self.names = {name: Constant(value) for name, value in constants.items()}
        self.filters = filters
        self.in_generation = False

    def template(self) -> tuple[Block, Block, Block]:
        prefix = self.block("for")
        outer_scope = self.names
        self.expect("for", "message", "in", "messages", "%}")
        self.names = outer_scope | {
            name: Variable(slot) for slot, name in enumerate(_LOOP_VARIABLES)
        }
        loop_body = self.block("endfor")
        self.expect("endfor", "%}")
        self.names = outer_scope
        return prefix, loop_body, self.block(self._END)

    def accept(self, token: str) -> bool:
        if matched := self.pending[-1] == token:
            self.pending.pop()
        return matched

    def expect(self, *tokens: str) -> None:
        for token in tokens:
            if not self.accept(token):
                raise TemplateError(f"expected {token}, found {self.pending[-1]}")

    def block(self, *end_tokens: str) -> Block:
        """Parse statements until a tag starts with one of ``end_tokens``, left unconsumed."""
        statements = []
        while True:
            if self.accept("{{"):
                statements.append(Write(self.expression()))
                self.expect("}}")
            elif not self.accept("{%"):
                statements.append(Write(self.pending.pop()))
            elif self.pending[-1] in end_tokens:
                return Block(tuple(statements))
            elif self.accept("if"):
                statements.append(self.condition())
            elif not self.in_generation and self.accept("generation"):
                statements.append(self.generation())
            else:
                raise TemplateError(
                    f"expected {' or '.join(end_tokens)}, found {self.pending[-1]}"
                )

    def generation(self) -> Generation:
        self.expect("%}")
        self.in_generation = True
        body = self.block("endgeneration")
        self.in_generation = False
        self.expect("endgeneration", "%}")
        return Generation(body)

    def condition(self) -> Conditional:
        test = self.expression()
        self.expect("%}")
        then = self.block("elif", "else", "endif")
        otherwise = Block(())
        if self.accept("elif"):
            return Conditional(test, then, self.condition())
        if self.accept("else"):
            self.expect("%}")
            otherwise = self.block("endif")
        self.expect("endif", "%}")
        return Conditional(test, then, otherwise)

    def expression(self, parent_precedence: int = 0):
        negated = self.accept("not")
        left = (
            Apply(operator.not_, (self.expression(_NOT_PRECEDENCE),))
            if negated
            else self.operand()
        )
        while _OPERATORS.get(symbol := self.pending[-1], (0,))[0] > parent_precedence:
            precedence, function = _OPERATORS[self.pending.pop()]
            right = self.expression(precedence)
            if function:
                left = Apply(function, (left, right))
            elif symbol == "and":
                left = Conditional(left, Apply(bool, (right,)), Constant(False))
            else:
                left = Conditional(left, Constant(True), Apply(bool, (right,)))
        return left

    def operand(self):
        token = self.pending.pop()
        if token == "(":
            node = self.expression()
            self.expect(")")
        elif re.fullmatch(rf"{_STRING_PATTERN}|[0-9]+", token):
            try:
                node = Constant(ast.literal_eval(token.replace("\n", r"\n")))
            except SyntaxError as error:
                raise TemplateError(f"malformed literal {token}") from error
        else:
            node = self.known(token, self.names)
        while self.accept("|"):
            node = Apply(self.known(self.pending.pop(), self.filters), (node,))
        return node

    @staticmethod
    def known(name: str, namespace: Mapping):
        if name not in namespace:
            raise TemplateError(
                f"{name} can't be used here; there are {', '.join(namespace)}"
            )
        return namespace[name]
