"""CLI entry points for ``spark-submit`` or ``python -m``. Commands share state only through the lake's folders."""
