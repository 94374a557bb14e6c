"""Public licence notices in SPDX template markup, each paired with the label assigned to its matches."""

# Licence names, matched as phrases anywhere in the text.
NAMES = (
    ("mit", "MIT License"),
    ("apache", "Apache License"),
    ("gpl", "General Public License"),
)

_CREATIVE_COMMONS = (
    "<<beginOptional>>This work is<<endOptional>> licensed under "
    '<<beginOptional>><<var;name="article";match="a|the">><<endOptional>> '
    '<<var;name="family";match="CC BY|Creative Commons Attribution">> {terms} '
    '<<var;name="version";match="1.0|2.0|2.5|3.0|4.0">> '
    "<<beginOptional>><<beginOptional>>International<<endOptional>> License<<endOptional>>"
)
_NON_COMMERCIAL = '<<var;name="use";match="NC|NonCommercial">>'
_SHARE_ALIKE = '<<var;name="sharing";match="SA|ShareAlike">>'
_NO_DERIVATIVES = '<<var;name="changes";match="ND|NoDerivatives|NoDerivs">>'
_GNU = (
    '<<beginOptional>>This <<var;name="work";match="program|library|file">><<endOptional>> '
    "is free software: you can redistribute it and/or modify it under the terms of the GNU {kind} General Public "
    "License as published by the Free Software Foundation, <<beginOptional>>either<<endOptional>> version "
    '<<var;name="version";match="1|2|2.1|3">> '
    "<<beginOptional>>of the License, or (at your option) any later version.<<endOptional>>"
)

# Standard notices that apply a licence to a work or reserve all rights.
NOTICES = (
    (
        "mit",
        '<<beginOptional>>Copyright <<var;name="holder";match=".+">><<endOptional>> '
        "Permission is hereby granted, free of charge, to any person obtaining a copy of "
        '<<var;name="files";original="this software and associated documentation files";match=".+">> '
        '(the "Software"), to deal in the Software without restriction',
    ),
    (
        "apache",
        "Licensed under the Apache License, Version 2.0 "
        '<<beginOptional>>(the "License"); you may not use <<var;name="work";original="this file";match=".+">> '
        "except in compliance with the License.<<endOptional>>",
    ),
    ("gpl", _GNU.format(kind="")),
    ("lgpl", _GNU.format(kind='<<var;name="kind";match="Lesser|Library">>')),
    ("agpl", _GNU.format(kind="Affero")),
    (
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met",
    ),
    (
        "isc",
        "Permission to use, copy, modify, and<<beginOptional>>/or<<endOptional>> distribute this software for any "
        "purpose with or without fee is hereby granted, provided that the above copyright notice and this "
        "permission notice appear in all copies.",
    ),
    (
        "mpl",
        "This Source Code Form is subject to the terms of the Mozilla Public License, "
        '<<var;name="version";match="v.|version">> 2.0.',
    ),
    (
        "unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
    ("cc0", "CC0 1.0 <<beginOptional>>Universal<<endOptional>>"),
    ("cc-by", _CREATIVE_COMMONS.format(terms="")),
    ("cc-by-sa", _CREATIVE_COMMONS.format(terms=_SHARE_ALIKE)),
    ("cc-by-nd", _CREATIVE_COMMONS.format(terms=_NO_DERIVATIVES)),
    ("cc-by-nc", _CREATIVE_COMMONS.format(terms=_NON_COMMERCIAL)),
    ("cc-by-nc-sa", _CREATIVE_COMMONS.format(terms=_NON_COMMERCIAL + _SHARE_ALIKE)),
    ("cc-by-nc-nd", _CREATIVE_COMMONS.format(terms=_NON_COMMERCIAL + _NO_DERIVATIVES)),
    (
        "all-rights-reserved",
        '<<beginOptional>>Copyright <<var;name="holder";match=".+">><<endOptional>> All rights reserved.',
    ),
)
