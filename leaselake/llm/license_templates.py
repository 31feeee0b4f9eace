"""License notice templates used by the license scanner."""

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """A notice's standard text and the key phrases that a match must contain verbatim."""

    label: str
    text: str
    key_phrases: tuple[str, ...]


def exact_template(label: str, phrase: str) -> LicenseTemplate:
    """Build a template that matches only the exact word sequence in `phrase`."""
    return LicenseTemplate(label, phrase, (phrase,))


# Every occurrence of these phrases is reported, even if it overlaps another match.
BASE_PHRASES = (
    exact_template("mit", "under the mit license"),
    exact_template("apache-2", "apache license version 2"),
    exact_template("cc-by-nc", "cc by nc"),
)

# Standard license notices and commonly used short forms.
_BSD_TERMS = (
    "Redistribution and use in source and binary forms, with or without modification, are "
    "permitted provided that the following conditions are met: Redistributions of source code must "
    "retain the above copyright notice, this list of conditions and the following disclaimer. "
    "Redistributions in binary form must reproduce the above copyright notice, this list of "
    "conditions and the following disclaimer in the documentation and/or other materials provided "
    "with the distribution."
)
_NOTICE_TEMPLATES = (
    LicenseTemplate(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction, including without limitation the rights to use, copy, modify, merge, "
        "publish, distribute, sublicense, and/or sell copies of the Software",
        ("permission is hereby granted", "without restriction"),
    ),
    LicenseTemplate(
        "apache-2",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file '
        "except in compliance with the License. You may obtain a copy of the License at",
        ("apache", "except in compliance"),
    ),
    LicenseTemplate(
        "apache-2", "under the Apache 2.0 License", ("apache", "2 0", "license")
    ),
    LicenseTemplate(
        "bsd-2-clause", _BSD_TERMS, ("source and binary forms", "must retain")
    ),
    LicenseTemplate(
        "bsd-3-clause",
        f"{_BSD_TERMS} Neither the name of the copyright holder nor the names of its contributors "
        "may be used to endorse or promote products derived from this software without specific "
        "prior written permission.",
        ("source and binary forms", "endorse or promote"),
    ),
    LicenseTemplate(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted, provided that the above copyright notice and this "
        "permission notice appear in all copies.",
        ("with or without fee",),
    ),
    LicenseTemplate(
        "mpl-2",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        ("mozilla public license", "2 0"),
    ),
    LicenseTemplate(
        "unlicense",
        "This is free and unencumbered software released into the public domain.",
        ("free and unencumbered", "public domain"),
    ),
    exact_template("cc0", "CC0 1.0"),
    exact_template("all-rights-reserved", "All rights reserved"),
)
_GNU_LICENSES = {
    "gpl-2": ("GNU General Public License", "2"),
    "gpl-3": ("GNU General Public License", "3"),
    "lgpl-2.1": ("GNU Lesser General Public License", "2.1"),
    "lgpl-3": ("GNU Lesser General Public License", "3"),
    "agpl-3": ("GNU Affero General Public License", "3"),
}
_GNU_WORDINGS = (
    "under the {name}, version {version}",
    "you can redistribute it and/or modify it under the terms of the {name} as published by the "
    "Free Software Foundation, either version {version} of the License",
)
_CREATIVE_COMMONS_LICENSES = {
    "cc-by": "Attribution",
    "cc-by-sa": "Attribution-ShareAlike",
    "cc-by-nd": "Attribution-NoDerivatives",
    "cc-by-nc": "Attribution-NonCommercial",
    "cc-by-nc-sa": "Attribution-NonCommercial-ShareAlike",
    "cc-by-nc-nd": "Attribution-NonCommercial-NoDerivatives",
}
_SPDX_NAMES = {
    "mit": "MIT",
    "apache-2": "Apache-2.0",
    "bsd-2-clause": "BSD-2-Clause",
    "bsd-3-clause": "BSD-3-Clause",
    "isc": "ISC",
    "mpl-2": "MPL-2.0",
    "unlicense": "Unlicense",
    "gpl-2": "GPL-2.0",
    "gpl-3": "GPL-3.0",
    "lgpl-2.1": "LGPL-2.1",
    "lgpl-3": "LGPL-3.0",
    "agpl-3": "AGPL-3.0",
}

TEMPLATES = (
    *_NOTICE_TEMPLATES,
    *(
        LicenseTemplate(
            label,
            wording.format(name=name, version=version),
            (name, f"version {version}"),
        )
        for label, (name, version) in _GNU_LICENSES.items()
        for wording in _GNU_WORDINGS
    ),
    *(
        exact_template(label, f"{name} {version}")
        for label, terms in _CREATIVE_COMMONS_LICENSES.items()
        for name in (label, f"Creative Commons {terms}")
        for version in ("3.0", "4.0")
    ),
    *(
        exact_template(label, f"SPDX-License-Identifier: {name}")
        for label, name in _SPDX_NAMES.items()
    ),
)
