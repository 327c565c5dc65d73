"""Text templates for licence detection."""

from typing import NamedTuple


class Template(NamedTuple):
    """A licence's reference text and the key phrases that a match must contain verbatim.

    If there are no key phrases, the full text is required. Matching ignores case and punctuation.
    """

    label: str
    text: str
    key_phrases: tuple[str, ...] = ()


def _make_gnu_templates(
    label: str, name: str, version: str
) -> tuple[Template, Template]:
    key_phrases = (f"GNU {name} Public License", f"version {version}")
    full_notice = (
        "free software: you can redistribute it and/or modify it under the terms of the "
        f"{key_phrases[0]} as published by the Free Software Foundation, either {key_phrases[1]} of the License"
    )
    short_notice = f"licensed under the {key_phrases[0]}, {key_phrases[1]}"
    return Template(label, full_notice, key_phrases), Template(
        label, short_notice, key_phrases
    )


# Standard notices and opening sentences of common public licences.
LICENSE_TEMPLATES = (
    Template("mit", "SPDX-License-Identifier: MIT"),
    Template("mit", "released under the terms of the MIT License", ("MIT License",)),
    Template(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        "software and associated documentation files (the Software), to deal in the Software "
        "without restriction",
        ("free of charge", "without restriction"),
    ),
    Template("apache-2", "SPDX-License-Identifier: Apache-2.0"),
    Template(
        "apache-2", "Licensed under the Apache License, Version 2.0", ("Apache", "2.0")
    ),
    *_make_gnu_templates("gpl-2", "General", "2"),
    *_make_gnu_templates("gpl-3", "General", "3"),
    *_make_gnu_templates("lgpl-2.1", "Lesser General", "2.1"),
    *_make_gnu_templates("lgpl-3", "Lesser General", "3"),
    *_make_gnu_templates("agpl-3", "Affero General", "3"),
    Template(
        "mpl-2",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
        ("Mozilla Public License", "2.0"),
    ),
    Template(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
        ("source and binary forms", "are permitted"),
    ),
    Template(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with "
        "or without fee is hereby granted",
        ("with or without fee", "is hereby granted"),
    ),
    Template(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
        ("unencumbered software", "public domain"),
    ),
    Template("cc0", "CC0 1.0 Universal"),
    Template("cc-by", "CC BY 4.0"),
    Template("cc-by", "Creative Commons Attribution 4.0"),
    Template("cc-by-sa", "CC BY-SA"),
    Template("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    Template("cc-by-nd", "CC BY-ND"),
    Template("cc-by-nc", "CC BY-NC"),
    Template("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    Template("all-rights-reserved", "All rights reserved"),
)
