"""Fields of embedded XML documents.

Spark's ``xpath`` evaluates an XPath 1.0 expression per row and returns the
matching text nodes in document order.  Elements are matched by local name so
namespaces and prefixes do not matter.  A malformed document raises an error,
which fails the job; a NULL or empty document gives NULL.

Every XPath call parses its document again.  :func:`first_texts` reads many
fields of a flat document with one ``from_xml``, after one XPath call that
checks it.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


# True for a document with more than plain text in the elements below its root.
NESTED = "/*/*/* or //comment() or //processing-instruction()"
FLAT_OPTIONS = {"ignoreNamespace": "true", "ignoreSurroundingSpaces": "false", "mode": "FAILFAST"}


def _local(name: str) -> str:
    return f"*[local-name()='{name}']"


def _texts(doc: Column, steps: list) -> Column:
    path = "//" + "/".join(_local(s) for s in steps) + "/text()"
    return F.xpath(doc, F.lit(path))


def nested_first_text(doc: Column, *steps: str) -> Column:
    """First non-empty text of the last element of ``steps``, each the child of the one before.

    The first step may sit at any depth.  Text is returned untrimmed.
    """
    texts = _texts(doc, list(steps))
    return F.get(F.filter(texts, lambda t: t != F.lit("")), 0)


def first_text(doc: Column, name: str) -> Column:
    """First non-empty text, in document order, of an element named ``name`` at any depth."""
    return nested_first_text(doc, name)


def first_texts(doc: Column, names: list) -> dict:
    """:func:`first_text` of each name, where a document whose root holds plain fields only is parsed once for all."""
    schema = ", ".join(f"`{name}` array<string>" for name in names)
    flat = F.from_xml(F.nullif(doc, F.lit("")), schema, FLAT_OPTIONS)
    nested = F.struct(*[_texts(doc, [name]).alias(name) for name in names])
    texts = F.when(F.xpath_boolean(doc, F.lit(NESTED)) | doc.contains("<![CDATA["), nested).otherwise(flat)
    # Spark evaluates ``texts`` once for all names, as it would not below a lambda function.
    blank = F.array(F.lit(""), F.lit(None).cast("string"))
    return {name: F.get(F.array_except(texts[name], blank), 0) for name in names}


def truncated_int(text: Column) -> Column:
    """A number read from text and truncated toward zero; non-numbers give NULL."""
    return text.try_cast("decimal(38,18)").try_cast("int")
