"""Phrases and notices used to detect common public licenses, mapped to their license labels."""

# Exact-match phrases. Match positions for these three are also reported in separate columns.
BASE_LICENSE_PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

# Additional license names and identifiers, which also require an exact match.
LICENSE_PHRASES = {
    "SPDX-License-Identifier: MIT": "mit",
    "SPDX-License-Identifier: Apache-2.0": "apache-2",
    "SPDX-License-Identifier: BSD-2-Clause": "bsd-2-clause",
    "SPDX-License-Identifier: BSD-3-Clause": "bsd-3-clause",
    "SPDX-License-Identifier: GPL-2.0": "gpl-2",
    "SPDX-License-Identifier: GPL-3.0": "gpl-3",
    "SPDX-License-Identifier: MPL-2.0": "mpl-2",
    "SPDX-License-Identifier: ISC": "isc",
    "GNU General Public License, version 2": "gpl-2",
    "GNU General Public License, version 3": "gpl-3",
    "GNU Lesser General Public License, version 3": "lgpl-3",
    "GNU Affero General Public License, version 3": "agpl-3",
    "Mozilla Public License, version 2": "mpl-2",
    "CC BY 4.0": "cc-by",
    "Creative Commons Attribution 4.0": "cc-by",
    "CC BY-SA": "cc-by-sa",
    "Creative Commons Attribution-ShareAlike": "cc-by-sa",
    "Creative Commons Attribution-NonCommercial": "cc-by-nc",
    "CC0 1.0 Universal": "cc0",
    "All rights reserved": "all-rights-reserved",
}

_BSD_CONDITIONS = """
    Redistribution and use in source and binary forms, with or without modification, are permitted
    provided that the following conditions are met: Redistributions of source code must retain the
    above copyright notice, this list of conditions and the following disclaimer. Redistributions in
    binary form must reproduce the above copyright notice, this list of conditions and the following
    disclaimer in the documentation and/or other materials provided with the distribution."""

_GNU_NOTICE = """
    This program is free software: you can redistribute it and/or modify it under the terms of the
    GNU {kind} General Public License as published by the Free Software Foundation, either version
    {version} of the License, or (at your option) any later version."""

# Standard license grants and file notices, fuzzy-matched to tolerate edits and insertions.
LICENSE_NOTICES = {
    """
    Permission is hereby granted, free of charge, to any person obtaining a copy of this software
    and associated documentation files (the "Software"), to deal in the Software without
    restriction, including without limitation the rights to use, copy, modify, merge, publish,
    distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
    Software is furnished to do so, subject to the following conditions: The above copyright notice
    and this permission notice shall be included in all copies or substantial portions of the
    Software.""": "mit",
    """
    Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except
    in compliance with the License. You may obtain a copy of the License at
    http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in
    writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT
    WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.""": "apache-2",
    _BSD_CONDITIONS: "bsd-2-clause",
    f"""{_BSD_CONDITIONS}
    Neither the name of the copyright holder nor the names of its contributors may be used to
    endorse or promote products derived from this software without specific prior written
    permission.""": "bsd-3-clause",
    _GNU_NOTICE.format(kind="", version="2"): "gpl-2",
    _GNU_NOTICE.format(kind="", version="3"): "gpl-3",
    _GNU_NOTICE.format(kind="Lesser", version="2.1"): "lgpl-2.1",
    _GNU_NOTICE.format(kind="Lesser", version="3"): "lgpl-3",
    _GNU_NOTICE.format(kind="Affero", version="3"): "agpl-3",
    """
    This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy
    of the MPL was not distributed with this file, You can obtain one at
    https://mozilla.org/MPL/2.0/.""": "mpl-2",
    """
    Permission to use, copy, modify, and/or distribute this software for any purpose with or without
    fee is hereby granted, provided that the above copyright notice and this permission notice
    appear in all copies.""": "isc",
    """
    This is free and unencumbered software released into the public domain. Anyone is free to copy,
    modify, publish, use, compile, sell, or distribute this software, either in source code form or
    as a compiled binary, for any purpose, commercial or non-commercial, and by any
    means.""": "unlicense",
}
