"""Reference text of common licence notices, as published by the licence stewards."""

from typing import NamedTuple


class Notice(NamedTuple):
    """A notice's standard `text` and the `key_phrases` in it that are required for a match."""

    label: str
    text: str
    key_phrases: tuple[str, ...]


# Phrases that assign their label wherever they occur in a text.
BASE_PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

_GNU_LICENSES = {
    "gpl-2": ("GNU General Public License", "version 2"),
    "gpl-3": ("GNU General Public License", "version 3"),
    "lgpl-2.1": ("GNU Lesser General Public License", "version 2.1"),
    "lgpl-3": ("GNU Lesser General Public License", "version 3"),
    "agpl-3": ("GNU Affero General Public License", "version 3"),
}
_GNU_WORDINGS = (
    "under the {}, {}",
    "under the terms of the {} as published by the Free Software Foundation, either {} of the License",
)

_CREATIVE_COMMONS = {
    "cc-by": "Attribution",
    "cc-by-sa": "Attribution-ShareAlike",
    "cc-by-nd": "Attribution-NoDerivatives",
    "cc-by-nc": "Attribution-NonCommercial",
    "cc-by-nc-sa": "Attribution-NonCommercial-ShareAlike",
    "cc-by-nc-nd": "Attribution-NonCommercial-NoDerivatives",
}
_CREATIVE_COMMONS_VERSIONS = ("1.0", "2.0", "2.5", "3.0", "4.0")

# Maps SPDX identifiers, without the -only and -or-later suffixes, to labels.
_SPDX_IDS = {
    "0BSD": "bsd",
    "AGPL-3.0": "agpl-3",
    "Apache-2.0": "apache-2",
    "Artistic-2.0": "artistic-2",
    "BSD-2-Clause": "bsd",
    "BSD-3-Clause": "bsd",
    "BSL-1.0": "boost-1",
    "EPL-1.0": "epl-1",
    "EPL-2.0": "epl-2",
    "GPL-2.0": "gpl-2",
    "GPL-3.0": "gpl-3",
    "ISC": "isc",
    "LGPL-2.1": "lgpl-2.1",
    "LGPL-3.0": "lgpl-3",
    "MIT": "mit",
    "MPL-2.0": "mpl-2",
    "Unlicense": "unlicense",
    "Zlib": "zlib",
}


def _verbatim_notice(label: str, text: str) -> Notice:
    return Notice(label, text, (text,))


NOTICES = (
    Notice("all-rights-reserved", "All rights reserved", ("All rights reserved",)),
    Notice(
        "apache-2", "under the Apache License, Version 2.0", ("Apache License", "2.0")
    ),
    Notice(
        "apache-2",
        "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
        ("apache.org/licenses/LICENSE-2.0",),
    ),
    Notice(
        "boost-1",
        "under the Boost Software License, Version 1.0",
        ("Boost Software License",),
    ),
    Notice(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted",
        ("source and binary forms", "are permitted"),
    ),
    Notice("cc0", "CC0 1.0 Universal", ("CC0 1.0",)),
    Notice(
        "epl-2",
        "the terms of the Eclipse Public License 2.0",
        ("Eclipse Public License", "2.0"),
    ),
    Notice(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without "
        "fee is hereby granted",
        ("with or without fee", "is hereby granted"),
    ),
    Notice("mit", "under the MIT License", ("MIT License",)),
    Notice(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
        ("is hereby granted", "free of charge"),
    ),
    Notice(
        "mpl-2",
        "the terms of the Mozilla Public License, v. 2.0",
        ("Mozilla Public License", "2.0"),
    ),
    Notice(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
        ("unencumbered software", "public domain"),
    ),
    *(
        Notice(label, wording.format(*phrases), phrases)
        for label, phrases in _GNU_LICENSES.items()
        for wording in _GNU_WORDINGS
    ),
    *(
        _verbatim_notice(label, f"{name} {version.replace('version ', 'v')}")
        for label, (name, version) in _GNU_LICENSES.items()
    ),
    *(
        _verbatim_notice(label, f"{name} {version}")
        for label, terms in _CREATIVE_COMMONS.items()
        for version in _CREATIVE_COMMONS_VERSIONS
        # "NoDerivatives" was called "NoDerivs" before version 4.0.
        for spelling in [
            terms if version == "4.0" else terms.replace("NoDerivatives", "NoDerivs")
        ]
        for name in (label, f"Creative Commons {spelling}")
    ),
    *(
        _verbatim_notice(label, f"SPDX-License-Identifier: {spdx_id}")
        for spdx_id, label in _SPDX_IDS.items()
    ),
)
