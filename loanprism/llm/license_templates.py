"""Templates for common license notices, keyed by SPDX identifier."""

# Short notices, and the opening sentences or standard headers of the licenses. Matching ignores case and punctuation.
_LICENSE_TEXTS = {
    "MIT": [
        "under the MIT License",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated"
        ' documentation files (the "Software"), to deal in the Software without restriction',
    ],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0"],
    "BSD-2-Clause": ["BSD 2-Clause License"],
    "BSD-3-Clause": [
        "BSD 3-Clause License",
        "nor the names of its contributors may be used to endorse or promote products derived from this software"
        " without specific prior written permission",
    ],
    "ISC": [
        "under the ISC License",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby"
        " granted, provided that the above copyright notice and this permission notice appear in all copies",
    ],
    "MPL-2.0": ["Mozilla Public License, v. 2.0", "Mozilla Public License Version 2.0"],
    "Unlicense": [
        "This is free and unencumbered software released into the public domain"
    ],
    "CC0-1.0": ["CC0 1.0 Universal", "under CC0 1.0"],
    "LicenseRef-All-Rights-Reserved": ["All rights reserved"],
}

# The name and version of each GNU license.
_GNU_LICENSES = {
    "GPL-2.0": ("GNU General Public License", "2"),
    "GPL-3.0": ("GNU General Public License", "3"),
    "LGPL-2.1": ("GNU Lesser General Public License", "2.1"),
    "LGPL-3.0": ("GNU Lesser General Public License", "3"),
    "AGPL-3.0": ("GNU Affero General Public License", "3"),
}

# The abbreviation and full name of each Creative Commons license.
_CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}


def standard_templates() -> list[tuple[str, str]]:
    """Return the built-in templates as (license id, text) pairs."""
    texts_by_license = dict(_LICENSE_TEXTS)
    for license_id, (name, version) in _GNU_LICENSES.items():
        header = f"{name} as published by the Free Software Foundation, either version {version} of the License"
        texts_by_license[license_id] = [f"{name}, version {version}", header]
    for short_name, full_name in _CREATIVE_COMMONS.items():
        texts_by_license[f"CC-{short_name}-4.0"] = [
            f"CC {short_name} 4.0",
            f"Creative Commons {full_name} 4.0",
        ]
    tags = [
        (name, f"SPDX-License-Identifier: {name}")
        for name in texts_by_license
        if not name.startswith("LicenseRef")
    ]
    return [
        (license_id, text)
        for license_id, texts in texts_by_license.items()
        for text in texts
    ] + tags
