"""Text templates for common licenses, keyed by SPDX identifier: names, standard notices and opening grants."""

from collections.abc import Iterator

_BSD_CLAUSES = """
    Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
    following conditions are met: Redistributions of source code must retain the above copyright notice, this list of
    conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright notice,
    this list of conditions and the following disclaimer in the documentation and/or other materials provided with the
    distribution.
"""
_BSD_ENDORSEMENT = """
    Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote
    products derived from this software without specific prior written permission.
"""

_LICENSE_TEMPLATES = {
    "Apache-2.0": [
        "Apache License, Version 2.0",
        "Apache License 2.0",
        """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
        compliance with the License. You may obtain a copy of the License at""",
    ],
    "BSD-2-Clause": ["BSD 2-Clause License", _BSD_CLAUSES],
    "BSD-3-Clause": ["BSD 3-Clause License", _BSD_CLAUSES + _BSD_ENDORSEMENT],
    "CC0-1.0": ["CC0 1.0", "creativecommons.org/publicdomain/zero/1.0"],
    "ISC": [
        "under the ISC License",
        """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
        hereby granted, provided that the above copyright notice and this permission notice appear in all copies.""",
    ],
    "MIT": [
        "the MIT License",
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
        documentation files (the "Software"), to deal in the Software without restriction, including without limitation
        the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and
        to permit persons to whom the Software is furnished to do so, subject to the following conditions""",
    ],
    "MPL-2.0": [
        "Mozilla Public License, v. 2.0",
        "Mozilla Public License Version 2.0",
        "Mozilla Public License 2.0",
    ],
    "Unlicense": [
        "This is free and unencumbered software released into the public domain."
    ],
}

_GNU_LICENSES = {
    "GPL-2.0": ("General", "2"),
    "GPL-3.0": ("General", "3"),
    "LGPL-2.1": ("Lesser General", "2.1"),
    "LGPL-3.0": ("Lesser General", "3"),
    "AGPL-3.0": ("Affero General", "3"),
}
_CC_TERMS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "ND": "NoDerivatives",
    "SA": "ShareAlike",
}
_CC_LICENSES = ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND")
_CC_VERSIONS = ("3.0", "4.0")


def standard_templates() -> list[tuple[str, str]]:
    """Return the built-in templates as (license ID, text) pairs."""
    templates = list(_iter_templates())
    spdx_tags = [
        (license_id, f"SPDX-License-Identifier: {license_id}")
        for license_id in dict(templates)
    ]
    return [
        *templates,
        *spdx_tags,
        ("LicenseRef-All-Rights-Reserved", "All rights reserved"),
    ]


def _iter_templates() -> Iterator[tuple[str, str]]:
    for license_id, texts in _LICENSE_TEMPLATES.items():
        yield from ((license_id, text) for text in texts)
    for license_id, (variant, version) in _GNU_LICENSES.items():
        title = f"GNU {variant} Public License"
        yield license_id, f"{title}, version {version}"
        yield license_id, f"{title} v{version}"
        yield license_id, f"{title} as published by the Free Software Foundation, either version {version} of the License"
    for terms in _CC_LICENSES:
        for version in _CC_VERSIONS:
            license_id = f"CC-{terms}-{version}"
            yield license_id, f"CC {terms} {version}"
            yield license_id, f"Creative Commons {'-'.join(map(_CC_TERMS.get, terms.split('-')))} {version}"
            yield license_id, f"creativecommons.org/licenses/{terms}/{version}"
