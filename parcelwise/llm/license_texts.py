"""Wording of common licenses and of the notices that refer to them."""

from importlib.resources import files

_MIT_GRANT = (
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
    'documentation files (the "Software"), to deal in the Software without restriction, including without limitation the '
    "rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit "
    "persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright notice and "
    "this permission notice shall be included in all copies or substantial portions of the Software."
)
_ISC_GRANT = (
    "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
    "provided that the above copyright notice and this permission notice appear in all copies."
)
_BSD_CONDITIONS = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
    "following conditions are met: Redistributions of source code must retain the above copyright notice, this list of "
    "conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright notice, this "
    "list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution."
)
_APACHE_HEADER = (
    'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the '
    "License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable "
    'law or agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT '
    "WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied."
)
LICENSE_TEXTS = {
    "MIT text": _MIT_GRANT,
    "ISC text": _ISC_GRANT,
    "BSD text": _BSD_CONDITIONS,
    "Apache-2.0 header": _APACHE_HEADER,
    "MIT notice": "Released under the MIT License.",
    "Apache-2.0 notice": "Licensed under the Apache License, Version 2.0.",
    "All rights reserved": "All rights reserved.",
    "MPL-2.0 header": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not "
        "distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."
    ),
    "MPL-1.1 header": (
        'The contents of this file are subject to the Mozilla Public License Version 1.1 (the "License"); you may not use this '
        "file except in compliance with the License. You may obtain a copy of the License at http://www.mozilla.org/MPL/"
    ),
    "CC0-1.0 notice": (
        "To the extent possible under law, the author(s) have dedicated all copyright and related and neighboring rights to "
        "this software to the public domain worldwide."
    ),
    "Unlicense text": (
        "This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, publish, use, "
        "compile, sell, or distribute this software, either in source code form or as a compiled binary, for any purpose, "
        "commercial or non-commercial, and by any means."
    ),
}
# Phrases that tell a license from its relatives; without them a text is not a match.
TELLING_PHRASES = {
    "Apache-2.0 header": ["Apache License Version 2.0"],
    "Apache-2.0 notice": ["Apache License Version 2.0"],
    "MPL-2.0 header": ["Mozilla Public License v. 2.0"],
    "MPL-1.1 header": ["Version 1.1"],
}

for _name, _kind, _version, _date in [
    ("GPL-1.0", "General", "1", "February 1989"),
    ("GPL-2.0", "General", "2", "June 1991"),
    ("GPL-3.0", "General", "3", "29 June 2007"),
    ("LGPL-2.0", "Library General", "2", "June 1991"),
    ("LGPL-2.1", "Lesser General", "2.1", "February 1999"),
    ("LGPL-3.0", "Lesser General", "3", "29 June 2007"),
    ("AGPL-3.0", "Affero General", "3", "19 November 2007"),
]:
    _title = f"GNU {_kind} Public License"
    _free = "This program is free software: you can redistribute it and/or modify it under the terms of the"
    for _form, _text in {
        "header": f"{_free} {_title} as published by the Free Software Foundation, either version {_version} of the License, "
        "or (at your option) any later version.",
        "only header": f"{_free} {_title} version {_version} as published by the Free Software Foundation.",
        "notice": f"This work is licensed under the {_title}, version {_version}.",
        "mention": f"{_title} Version {_version}, {_date}",
    }.items():
        LICENSE_TEXTS[f"{_name} {_form}"] = _text
        TELLING_PHRASES[f"{_name} {_form}"] = [_title, f"version {_version}"]
    TELLING_PHRASES[f"{_name} only header"] = [f"{_title} version {_version}"]

for _code, _words in {
    "BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial", "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}.items():
    for _version in ("1.0", "2.0", "2.5", "3.0", "4.0"):
        for _form, _text, _phrase in (
            ("notice" if _code != "BY" else "short notice", f"Licensed under CC {_code} {_version}.", f"CC {_code} {_version}"),
            ("long notice" if _code != "BY" else "notice", f"This work is licensed under a Creative Commons {_words} {_version} International License.", f"{_words} {_version}"),
        ):
            LICENSE_TEXTS[f"CC {_code} {_version} {_form}"] = _text
            TELLING_PHRASES[f"CC {_code} {_version} {_form}"] = [_phrase]


def license_bodies() -> dict[str, str]:
    """The longer licenses, whole."""
    folder = files("parcelwise.llm") / "license_bodies"
    return {f"{file.name.removesuffix('.txt')} text": file.read_text() for file in sorted(folder.iterdir(), key=lambda f: f.name)}
