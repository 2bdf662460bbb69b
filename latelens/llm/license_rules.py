"""Signatures of licence notices, in order of priority.

Each line has a label, a keyword, and a pattern over the text's words in lower case with one space
between them.  The keyword begins a word of every text that the pattern fits.  Earlier lines win
where two cover the same words.
"""

RULES = """
mit | granted free | permission is hereby granted free of charge to any person obtaining a copy
mit | mit licen | (?:the )?mit licen[sc]e(?: mit)?
mit | under the mit | licen[sc]ed? under the mit(?: licen[sc]e)?
mit | under mit | licen[sc]ed? under mit(?: licen[sc]e)?
mit | terms of the mit | under the terms of the mit(?: licen[sc]e)?
mit | identifier mit | spdx license identifier mit
mit | mit licen | mit licen[sc]ed
mit | under the mit | (?:released|distributed|published|available|provided|offered) under the mit(?: licen[sc]e)?
mit | under mit | (?:released|distributed|published|available|provided|offered) under mit(?: licen[sc]e)?
mit | expat licen | (?:the )?expat licen[sc]e
mit | opensource org | opensource org licenses? mit(?: license)?(?: php)?
mit | the above copyright | the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software
mit | to deal in the software | to deal in the software without restriction including without limitation the rights to use copy modify merge publish distribute sublicense and or sell copies
mit-0 | mit 0 | (?:spdx license identifier )?mit 0(?: licen[sc]e)?
mit-0 | mit no | mit no attribution(?: licen[sc]e)?
x11 | x11 licen | (?:the )?(?:mit )?x11 licen[sc]e
x11 | except as contained | except as contained in this notice the name of .{1,80}? shall not be used in advertising or otherwise to promote the sale
apache-2 | apache | apache licen[sc]e,? version 2(?: 0)?
apache-2 | apache | licen[sc]ed under (?:the )?apache licen[sc]e(?: version)? 2(?: 0)?
apache-2 | apache | (?:spdx license identifier )?apache 2 0(?: licen[sc]e)?
apache-2 | apache | (?:the )?apache (?:software )?(?:licen[sc]e )?v(?:ersion)? ?2(?: 0)?(?: licen[sc]ed?)?
apache-2 | apache | apache (?:software )?licen[sc]e 2(?: 0)?
apache-2 | apache | apache 2(?: 0)? licen[sc]ed?
apache-2 | apache | (?:released|distributed|published|available|provided|offered|licen[sc]ed) under (?:the )?apache 2(?: 0)?(?: licen[sc]e)?
apache-2 | asl | asl ?(?:v|version )?2(?: 0)?
apache-2 | apache org | apache org licenses license 2 0(?: txt| html)?
apache-2 | opensource org | opensource org licenses apache 2 0
apache-2 | unless required by | unless required by applicable law or agreed to in writing software distributed under the licen[sc]e is distributed on an as is basis
apache-2 | each contributor hereby | each contributor hereby grants to you a perpetual worldwide non exclusive no charge royalty free irrevocable (?:copyright|except as stated in this section patent) license
apache-1.1 | apache | apache (?:software )?licen[sc]e version 1 1
apache-1.0 | apache | apache (?:software )?licen[sc]e version 1 0
apache | apache | (?:the )?apache (?:software )?licen[sc]e
apache | apache licen | apache licen[sc]ed
apache | apache software | this product includes software developed (?:by|at) the apache software foundation
agpl-3 | affero | gnu affero general public licen[sc]e(?: as published by the free software foundation)?(?: either)? v(?:ersion )?3(?: 0)?
agpl-3 | agpl | (?:spdx license identifier )?(?:gnu )?agpl ?v?3(?: 0)?(?: only| or later)?
agpl-3 | agpl | (?:gnu )?agpl (?:licen[sc]e )?v(?:ersion)? ?3(?: 0)?(?: only| or later)?
agpl-3 | gnu org | gnu org licenses agpl(?: 3 0)?(?: html| txt)?
agpl-3 | remote network | remote network interaction use with the gnu general public licen[sc]e
agpl-3 | specifically designed | specifically designed to ensure cooperation with the community in the case of network server software
agpl | affero | (?:gnu )?affero general public licen[sc]e
agpl | agpl | (?:the )?(?:gnu )?agpl
agpl | affero | you should have received a copy of the gnu affero general public licen[sc]e along with this (?:program|library|software)
lgpl-3 | lesser | gnu lesser general public licen[sc]e(?: as published by the free software foundation)?(?: either)? v(?:ersion )?3(?: 0)?
lgpl-2.1 | lesser | gnu lesser general public licen[sc]e(?: as published by the free software foundation)?(?: either)? v(?:ersion )?2 1
lgpl-2 | library | gnu library general public licen[sc]e(?: version 2)?
lgpl-2 | lgpl | (?:gnu )?lgpl ?(?:licen[sc]e )?(?:v|version )?2(?: 0)?(?: only| or later)?
lgpl-3 | lgpl | (?:spdx license identifier )?(?:gnu )?lgpl ?v?3(?: 0)?(?: only| or later)?
lgpl-3 | lgpl | (?:gnu )?lgpl (?:licen[sc]e )?v(?:ersion)? ?3(?: 0)?(?: only| or later)?
lgpl-3 | gnu org | gnu org licenses lgpl 3 0(?: html| txt)?
lgpl-3 | lesser | this version of the gnu lesser general public licen[sc]e incorporates the terms and conditions of version 3 of the gnu general public licen[sc]e
lgpl-2.1 | lgpl | (?:spdx license identifier )?(?:gnu )?lgpl ?v?2 1(?: only| or later)?
lgpl-2.1 | lgpl | (?:gnu )?lgpl (?:licen[sc]e )?v(?:ersion)? ?2 1(?: only| or later)?
lgpl-2.1 | gnu org | gnu org licenses (?:old licenses )?lgpl 2 1(?: html| txt)?
lgpl-2.1 | lesser | this library is free software you can redistribute it and or modify it under the terms of the gnu lesser general public license as published by the free software foundation either version 2 1 of the license
lgpl | lesser | gnu lesser general public licen[sc]e
lgpl | lgpl | (?:the )?(?:gnu )?lgpl
lgpl | lesser | (?:gnu )?lesser general public licen[sc]e
lgpl | library general | (?:gnu )?library general public licen[sc]e
lgpl | lesser | you should have received a copy of the gnu lesser general public licen[sc]e along with this (?:program|library|software)
gpl-3 | general public | gnu general public licen[sc]e(?: as published by the free software foundation)?(?: either)? v(?:ersion )?3(?: 0)?(?: or any later version)?
gpl-2 | general public | gnu general public licen[sc]e(?: as published by the free software foundation)?(?: either)? v(?:ersion )?2(?: 0)?(?: or any later version)?
gpl-1 | general public | gnu general public licen[sc]e version 1
gpl-1 | gpl | (?:gnu )?gpl ?(?:v|version )?1(?: 0)?(?: only| or later)?
gpl-3 | gpl | (?:spdx license identifier )?(?:gnu )?gpl ?v?3(?: 0)?(?: only| or later)?
gpl-3 | gpl | (?:gnu )?gpl (?:licen[sc]e )?v(?:ersion)? ?3(?: 0)?(?: only| or later)?
gpl-3 | gnu org | gnu org licenses gpl 3 0(?: html| txt)?
gpl-3 | general public | this program is free software you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation either version 3 of the license
gpl-3 | general public | the gnu general public licen[sc]e is a free copyleft licen[sc]e for software and other kinds of works
gpl-3 | general public | the gnu general public licen[sc]e is intended to guarantee your freedom to share and change all versions of a program
gpl-2 | gpl | (?:spdx license identifier )?(?:gnu )?gpl ?v?2(?: 0)?(?: only| or later)?
gpl-2 | gpl | (?:gnu )?gpl (?:licen[sc]e )?v(?:ersion)? ?2(?: 0)?(?: only| or later)?
gpl-2 | gnu org | gnu org licenses (?:old licenses )?gpl 2 0(?: html| txt)?
gpl-2 | general public | this program is free software you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation either version 2 of the license
gpl-2 | general public | the gnu general public licen[sc]e is intended to guarantee your freedom to share and change free software
gpl | general public | (?:gnu )?general public licen[sc]e
gpl | gpl | (?:(?:released|distributed|published|available|provided|offered|licen[sc]ed) under|covered by|under the terms of) (?:the )?(?:terms of the )?(?:gnu )?gpl(?: licen[sc]e)?(?! (?:licen[sc]e )?(?:v|version)? ?[0-9])
gpl | gpl | gpl(?: licen[sc]ed?| compatible licen[sc]e)(?! (?:v|version)? ?[0-9])
gpl | gnu org | gnu org (?:licenses|copyleft) gpl(?: html| txt)?
gpl | general public | you should have received a copy of the gnu general public licen[sc]e along with this (?:program|library|software)
gfdl | free documentation | gnu free documentation licen[sc]e(?: version 1 [123])?
gfdl | gfdl | (?:gnu )?gfdl(?: 1 [123])?
gfdl | permission is granted | permission is granted to copy distribute and or modify this document under the terms of the gnu free documentation licen[sc]e
gfdl | with no invariant | with no invariant sections no front cover texts and no back cover texts
classpath-exception | classpath | classpath exception(?: 2 0)?
classpath-exception | linking this library | linking this library statically or dynamically with other modules is making a combined work based on this library
bsd-2 | redistribution | redistribution and use in source and binary forms with or without modification are permitted
bsd-2 | bsd | (?:simplified bsd licen[sc]e|bsd 2 clause(?: licen[sc]e)?|2 clause bsd(?: licen[sc]e)?)
bsd-2 | bsd | (?:two clause bsd|bsd two clause)(?: licen[sc]e)?
bsd-2 | freebsd | (?:the )?freebsd licen[sc]e
bsd-2 | bsd2 | bsd2(?: licen[sc]e)?
bsd-2 | opensource org | opensource org licenses bsd 2 clause
bsd-3 | bsd | (?:new bsd licen[sc]e|modified bsd licen[sc]e|bsd 3 clause(?: licen[sc]e)?|3 clause bsd(?: licen[sc]e)?)
bsd-3 | neither the name | neither the name of .{1,80}? may be used to endorse or promote products
bsd-3 | bsd | (?:three clause bsd|bsd three clause|revised bsd)(?: licen[sc]e)?
bsd-3 | bsd3 | bsd3(?: licen[sc]e)?
bsd-3 | opensource org | opensource org licenses bsd 3 clause
bsd-4 | bsd | (?:original bsd licen[sc]e|bsd 4 clause(?: licen[sc]e)?|4 clause bsd(?: licen[sc]e)?)
bsd-4 | all advertising materials | all advertising materials mentioning features or use of this software must display the following acknowledge?ment
bsd-0 | 0bsd | 0bsd(?: licen[sc]e)?
bsd-0 | zero clause | zero clause bsd(?: licen[sc]e)?
bsd-0 | bsd zero | bsd zero clause(?: licen[sc]e)?
bsd | bsd | (?:the )?bsd(?: style)? licen[sc]e
bsd | bsd licen | bsd licen[sc]ed
bsd | bsd | (?:released|distributed|published|available|provided|offered|licen[sc]ed) under (?:the |a )?(?:terms of the )?bsd(?: style)?(?: licen[sc]e)?(?! [0-9])
bsd | opensource org | opensource org licenses bsd license(?: php)?
bsd | redistributions of source | redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer
bsd | redistributions in binary | redistributions in binary form must reproduce the above copyright notice this list of conditions and the following disclaimer
bsd-1 | bsd | (?:bsd 1 clause|1 clause bsd)(?: licen[sc]e)?
bsd-3-clear | bsd | (?:clear bsd|bsd 3 clause clear)(?: licen[sc]e)?
bsd-2-patent | bsd | bsd 2 clause (?:plus )?patent(?: licen[sc]e)?
isc | isc licen | (?:the )?isc licen[sc]e
isc | permission to use | permission to use copy modify and or distribute this software for any purpose
isc | isc licen | isc licen[sc]ed
isc | under the isc | (?:released|distributed|published|available|provided|offered|licen[sc]ed) under the isc(?: licen[sc]e)?
isc | internet s | internet (?:systems|software) consortium licen[sc]e
mpl-2 | mozilla | mozilla public licen[sc]e (?:v |version )?2 0
mpl-1.1 | mozilla | mozilla public licen[sc]e (?:v |version )?1 1
mpl-1.1 | mpl | (?:the )?mpl ?(?:licen[sc]e )?(?:v|version )? ?1 1
mpl-1.1 | mozilla org | mozilla org mpl mpl 1 1(?: html)?
mpl-1.0 | mozilla | mozilla public licen[sc]e (?:v |version )?1 0
mpl-1.0 | mpl | (?:the )?mpl ?(?:licen[sc]e )?(?:v|version )? ?1 0
mpl | mozilla | mozilla public licen[sc]e
mpl | mpl | (?:released|distributed|published|available|provided|offered|licen[sc]ed) under (?:the )?(?:terms of the )?mpl(?! (?:v|version)? ?[0-9])
mpl | mpl licen | mpl licen[sc]ed
mpl-2 | mpl | (?:spdx license identifier )?mpl 2 0
mpl-2 | mpl | (?:the )?mpl ?(?:licen[sc]e )?(?:v|version )? ?2(?: 0)?
mpl-2 | mozilla | mozilla public licen[sc]e,? (?:v|version )?2
mpl-2 | mozilla | this source code form is subject to the terms of the mozilla public licen[sc]e v 2 0
mpl-2 | mozilla org | mozilla org mpl 2 0
epl-2 | eclipse | eclipse public licen[sc]e (?:v |version )?2 0
epl-1 | eclipse | eclipse public licen[sc]e (?:v |version )?1 0
epl-1 | epl | epl ?(?:v|version )?1(?: 0)?
epl-1 | eclipse org | eclipse org legal epl v10(?: html)?
epl | eclipse | eclipse public licen[sc]e
epl | the accompanying materials | this program and the accompanying materials are made available under the terms of the eclipse public licen[sc]e
epl-2 | epl | (?:spdx license identifier )?epl 2 0
epl-2 | epl | epl (?:v|version )2(?: 0)?
epl-2 | eclipse org | eclipse org legal epl (?:2 0|v20)(?: html)?
edl | eclipse | eclipse distribution licen[sc]e(?: v(?:ersion )? ?1 0)?
cddl-1 | cddl | cddl(?: 1 [01])?
cddl-1 | common development | common development and distribution licen[sc]e(?: version 1 [01])?
cddl-1 | cddl | cddl (?:v|version )1(?: [01])?
cpl-1 | common public | common public licen[sc]e(?: version 1 0)?
ipl-1 | ibm public | ibm public licen[sc]e(?: version 1 0)?
eupl | european union | european union public licen[sc]e(?: v(?:ersion )? ?1 [012])?
eupl | eupl | eupl(?: v?1 [012])?
eupl | eupl | eupl (?:v|version )?1 [012]
eupl | european union | licen[sc]ed under the european union public licen[sc]e
cecill | cecill | cecill(?: [abc12]){0,2}(?: licen[sc]e)?
cecill | cecill | licence cecill(?: [abc12]){0,2}
cecill | cea cnrs inria | cea cnrs inria logiciel libre
osl-3 | open software | open software licen[sc]e(?: v(?:ersion )? ?3 0)?
osl-3 | osl | osl (?:v|version )?3 0
osl-2 | open software | open software licen[sc]e (?:v|version )?2 [01]
osl-1 | open software | open software licen[sc]e (?:v|version )?1 [01]
afl-3 | academic free | academic free licen[sc]e(?: v(?:ersion )? ?3 0)?
afl-3 | afl | afl (?:v|version )?3 0
afl-2 | academic free | academic free licen[sc]e (?:v|version )?(?: ?2 [01])
artistic-2 | artistic | artistic licen[sc]e 2 0
artistic-2 | artistic | artistic licen[sc]e (?:v|version )2(?: 0)?
artistic-1 | artistic | (?:the )?artistic licen[sc]e(?: 1 0)?
artistic | artistic licen | artistic licen[sc]ed
perl | same terms | same terms as perl(?: itself)?
perl | same terms | you can redistribute it and or modify it under the same terms as perl itself
python | python software | python software foundation licen[sc]e(?: version 2)?
python | psf licen | psf licen[sc]e(?: agreement)?(?: version)?(?: 2)?
python | python licen | (?:the )?python licen[sc]e(?: 2 0)?
php | php licen | (?:the )?php licen[sc]e(?: version 3(?: 01?)?)?
php | this product includes php | this product includes php software freely available from
ruby | ruby licen | (?:the )?ruby licen[sc]e
ruby | under the same terms as ruby | under the same terms as ruby(?: itself)?
zlib | zlib | (?:the )?zlib(?: libpng)? licen[sc]e
zlib | altered source | altered source versions must be plainly marked as such
zlib | zlib licen | zlib licen[sc]ed
zlib | the origin of this software | the origin of this software must not be misrepresented you must not claim that you wrote the original software
libpng | libpng | libpng licen[sc]e(?: version 2)?
boost-1 | boost | boost software licen[sc]e(?: version)?(?: 1 0)?
boost-1 | bsl | bsl 1 0
boost-1 | boost licen | boost licen[sc]ed?(?: 1 0)?
boost-1 | boost org | boost org license 1 0(?: txt)?
boost-1 | permission is hereby granted | permission is hereby granted free of charge to any person or organization obtaining a copy of the software and accompanying documentation covered by this license
openssl | openssl | openssl licen[sc]e
openssl | openssl project | this product includes software developed by the openssl project for use in the openssl toolkit
ncsa | illinois | university of illinois (?:ncsa )?open source licen[sc]e
ncsa | ncsa | ncsa(?: open source)? licen[sc]e
ncsa | to deal with the software | to deal with the software without restriction including without limitation the rights to use copy modify merge publish distribute sublicense and or sell copies
w3c | w3c | w3c software (?:notice and )?(?:document )?licen[sc]e
w3c | w3c document | w3c document licen[sc]e
w3c | w3c licen | (?:the )?w3c licen[sc]e
icu | unicode | unicode (?:data files and software )?licen[sc]e(?: agreement)?
unlicense | unlicense | (?:the )?unlicense
unlicense | unencumbered | free and unencumbered software released into the public domain
unlicense | unlicense org | unlicense org
unlicense | anyone is free to copy | anyone is free to copy modify publish use compile sell or distribute this software either in source code form or as a compiled binary
wtfpl | what the fuck | do what the fuck you want to public licen[sc]e
wtfpl | wtfpl | wtfpl
wtfpl | you just do | you just do what the fuck you want to
wtfpl | wtfpl net | wtfpl net
beerware | beer | beer ?ware licen[sc]e
beerware | you can buy me a beer | you can buy me a beer in return
postgresql | postgresql | postgresql licen[sc]e
ofl-1.1 | open font | sil open font licen[sc]e(?: version)?(?: 1 1)?
ofl-1.1 | ofl | ofl 1 1
ofl-1.1 | ofl | (?:sil )?ofl (?:v|version )1 1
ofl-1.1 | scripts sil | scripts sil org ofl
ofl-1.1 | this font software | this font software is licensed under the sil open font licen[sc]e version 1 1
bsl-1.1 | business source | business source licen[sc]e(?: 1 1)?
bsl-1.1 | busl | busl 1 1
bsl-1.1 | the licensor hereby grants you | the licensor hereby grants you the right to copy modify create derivative works redistribute and make non production use of the licensed work
sspl-1 | server side | server side public licen[sc]e(?: v(?:ersion )? ?1)?
sspl-1 | sspl | sspl(?: ?(?:v|version )?1(?: 0)?)?
elastic-2 | elastic | elastic licen[sc]e(?: v(?:ersion )? ?)?(?: ?2(?: 0)?)?
elastic-2 | provide the software to third | you may not provide the software to third parties as a hosted or managed service
commons-clause | commons clause | commons clause(?: licen[sc]e condition)?(?: v1 0)?
commons-clause | the right to sell | the licen[sc]e does not include and the licen[sc]e does not grant to you the right to sell the software
polyform | polyform | polyform (?:noncommercial|small business|shield|strict|free trial|perimeter) licen[sc]e(?: 1 0 0)?
cc0 | cc0 | (?:creative commons )?cc0(?: 1 0)?(?: universal)?
cc0 | no rights | no rights reserved
cc0 | creativecommons org publicdomain | creativecommons org publicdomain zero 1 0
cc0 | to the extent possible under law | to the extent possible under law .{1,120}? has waived all copyright and related or neighboring rights
cc-by-nc-nd | noderiv | (?:creative commons )?attribution noncommercial noderiv(?:ative)?s(?: [1234] [05])?
cc-by-nc-sa | share | (?:creative commons )?attribution noncommercial share ?alike(?: [1234] [05])?
cc-by-nc | noncommercial | (?:creative commons )?attribution noncommercial(?: [1234] [05])?
cc-by-nd | noderiv | (?:creative commons )?attribution noderiv(?:ative)?s(?: [1234] [05])?
cc-by-sa | share | (?:creative commons )?attribution share ?alike(?: [1234] [05])?
cc-by | creative commons | creative commons attribution(?: [1234] [05])?
cc-by-nc-nd | cc by | cc by nc nd(?: [1234] [05])?
cc-by-nc-nd | creativecommons org | creativecommons org licenses by nc nd(?: [1234] [05])?
cc-by-nc-nd | attribution non | (?:creative commons )?attribution non ?commercial no ?deriv(?:ative)?(?:s| works)?(?: [1234] [05])?(?: international| unported| generic)?
cc-by-nc-sa | cc by | cc by nc sa(?: [1234] [05])?
cc-by-nc-sa | creativecommons org | creativecommons org licenses by nc sa(?: [1234] [05])?
cc-by-nc-sa | attribution non | (?:creative commons )?attribution non ?commercial share ?alike(?: [1234] [05])?(?: international| unported| generic)?
cc-by-nc | cc by | cc by nc(?: [1234] [05])?
cc-by-nc | creativecommons org | creativecommons org licenses by nc(?! (?:nd|sa) )(?: [1234] [05])?
cc-by-nc | attribution non | (?:creative commons )?attribution non ?commercial(?: [1234] [05])?(?: international| unported| generic)?
cc-by-nd | cc by | cc by nd(?: [1234] [05])?
cc-by-nd | creativecommons org | creativecommons org licenses by nd(?: [1234] [05])?
cc-by-nd | attribution no | (?:creative commons )?attribution no ?deriv(?:ative)?(?:s| works)?(?: [1234] [05])?(?: international| unported| generic)?
cc-by-sa | cc by | cc by sa(?: [1234] [05])?
cc-by-sa | creativecommons org | creativecommons org licenses by sa(?: [1234] [05])?
cc-by-sa | attribution share | (?:creative commons )?attribution share ?alike(?: [1234] [05])?(?: international| unported| generic)?
cc-by | cc by | cc by(?: [1234] [05])?
cc-by | creativecommons org | creativecommons org licenses by(?! (?:nc|nd|sa) )(?: [1234] [05])?
cc-by | creative commons | creative commons attribution(?: [1234] [05])?(?: international| unported| generic)(?: licen[sc]e)?
creative-commons | creative commons | creative commons(?: public)? licen[sc]e
odbl | open database | open (?:data commons open )?database licen[sc]e(?: v1 0)?
odbl | odbl | odbl(?: (?:v|version )?1 0)?
odbl | opendatacommons | opendatacommons org licenses odbl(?: 1 0)?
odc-by | open data commons | open data commons attribution licen[sc]e
odc-by | odc by | odc by(?: (?:v|version )?1 0)?
odc-by | opendatacommons | opendatacommons org licenses by(?: 1 0)?
pddl | public domain dedication | (?:open data commons )?public domain dedication and licen[sc]e
pddl | opendatacommons | opendatacommons org licenses pddl(?: 1 0)?
ogl-3 | open government | open government licen[sc]e(?: v3(?: 0)?)?
ogl-3 | contains public sector | contains public sector information licen[sc]ed under the open government licen[sc]e(?: v3 0)?
cdla-permissive | community data | community data licen[sc]e agreement permissive(?: version [12] 0)?
cdla-sharing | community data | community data licen[sc]e agreement sharing(?: version 1 0)?
openrail | openrail | (?:bigscience |creativeml )?openrail(?: [ms])?(?: licen[sc]e)?
openrail | responsible ai licen | responsible ai licen[sc]es?
llama | llama | llama [234](?: [123])? community licen[sc]e(?: agreement)?
llama | llama | llama [234](?: [123])? is licen[sc]ed under the llama [234](?: [123])? community licen[sc]e
gemma | gemma | gemma terms of use
json | used for good | the software shall be used for good not evil
json | json licen | (?:the )?json licen[sc]e
llvm-exception | llvm exception | (?:with )?llvm exceptions?
gcc-exception | gcc runtime | gcc runtime library exception(?: version)?(?: 3 1)?
font-exception | font exception | (?:gpl )?font exception
autoconf-exception | autoconf | autoconf (?:configure script )?exception
bison-exception | bison | bison (?:parser )?exception
linux-syscall-note | linux syscall | linux syscall note
hpnd | historical permission | historical permission notice and disclaimer
npl | netscape public | netscape public licen[sc]e(?: version)?(?: 1 [01])?
cpal-1 | common public attribution | common public attribution licen[sc]e(?: version)?(?: 1 0)?
nposl-3 | non profit open | non profit open software licen[sc]e(?: version)?(?: 3 0)?
artistic-clarified | clarified artistic | clarified artistic licen[sc]e
cnri-python | cnri | cnri (?:open source|python)(?: gpl compatible)? licen[sc]e(?: agreement)?
zend | zend engine | zend engine licen[sc]e(?: version)?(?: 2 00)?
libtiff | libtiff | libtiff licen[sc]e
ijg | independent jpeg | this software is based in part on the work of the independent jpeg group
ijg | independent jpeg | independent jpeg group licen[sc]e
freetype | freetype | (?:the )?freetype (?:project )?licen[sc]e
bzip2 | bzip2 licen | bzip2 licen[sc]e
curl | curl licen | curl licen[sc]e
info-zip | info zip | info zip licen[sc]e
imagemagick | imagemagick | imagemagick licen[sc]e
vim | vim licen | (?:the )?vim licen[sc]e
tcl | tcl | tcl(?: tk)? licen[sc]e
netcdf | netcdf | netcdf licen[sc]e
ssleay | eric young | this product includes cryptographic software written by eric young
ubuntu-font | ubuntu font | ubuntu font licen[sc]e(?: version)?(?: 1 0)?
bitstream-vera | bitstream vera | bitstream vera (?:fonts? )?(?:copyright|licen[sc]e)
ipa-font | ipa font | ipa font licen[sc]e(?: agreement)?(?: v1 0)?
gust-font | gust font | gust font licen[sc]e
arphic | arphic | arphic public licen[sc]e
lppl | latex project | latex project public licen[sc]e(?: version)?(?: 1 [0123]c?)?
lppl | lppl | lppl(?: (?:v|version )?1 [0123]c?)?
ms-pl | microsoft public | microsoft public licen[sc]e(?: ms pl)?
ms-pl | ms pl | ms pl
ms-rl | microsoft reciprocal | microsoft reciprocal licen[sc]e(?: ms rl)?
ms-lpl | microsoft limited | microsoft limited public licen[sc]e
apsl-2 | apple public | apple public source licen[sc]e(?: version)?(?: [12] [012])?
upl-1 | universal permissive | universal permissive licen[sc]e(?: (?:v|version )?1 0)?
ecl-2 | educational community | educational community licen[sc]e(?: version)?(?: [12] 0)?
mulan-psl-2 | mulan | mulan (?:psl|permissive software licen[sc]e)(?: ?(?:v|version )?[12])?
blueoak-1 | blue oak | blue oak model licen[sc]e(?: 1 0 0)?
cal-1 | cryptographic autonomy | cryptographic autonomy licen[sc]e(?: version)?(?: 1 0)?
nasa-1.3 | nasa open | nasa open source agreement(?: version)?(?: 1 3)?
qpl-1 | q public | q public licen[sc]e(?: version)?(?: 1 0)?
rpl-1.5 | reciprocal public | reciprocal public licen[sc]e(?: (?:v|version )?1 [15])?
rpsl-1 | realnetworks | realnetworks public source licen[sc]e(?: (?:v|version )?1 0)?
sleepycat | sleepycat | sleepycat licen[sc]e
spl-1 | sun public | sun public licen[sc]e(?: version)?(?: 1 0)?
sissl | sun industry | sun industry standards source licen[sc]e(?: version)?(?: 1 [12])?
sgi-b-2 | sgi free | sgi free software licen[sc]e b(?: version)?(?: 2 0)?
wxwindows | wxwindows | wxwindows library licen[sc]e(?: version)?(?: 3 1)?
watcom-1 | sybase open | sybase open watcom public licen[sc]e(?: 1 0)?
zpl-2 | zope public | zope public licen[sc]e(?: (?:v|version )?[12] [01])?
openldap | openldap | openldap public licen[sc]e(?: (?:v|version )?2 [0-9])?
lpl-1 | lucent public | lucent public licen[sc]e(?: (?:v|version )?1 0(?:2| 2)?)?
xfree86 | xfree86 | xfree86 licen[sc]e(?: 1 1)?
efl-2 | eiffel forum | eiffel forum licen[sc]e(?: version)?(?: [12])?
fair | fair licen | (?:the )?fair licen[sc]e
intel | intel open source | intel open source licen[sc]e
nokia | nokia open source | nokia open source licen[sc]e
artistic-lal | free art | free art licen[sc]e(?: 1 [23])?
artistic-lal | licence art libre | licence art libre(?: 1 [23])?
cern-ohl | cern open hardware | cern open hardware licen[sc]e(?: (?:v|version )?[12](?: [012])?)?
cern-ohl | cern ohl | cern ohl(?: [psw])?(?: 2 0)?
tapr-ohl | tapr open | tapr open hardware licen[sc]e
solderpad | solderpad | solderpad hardware licen[sc]e(?: (?:v|version )?[02] [0-9]{1,2})?
open-publication | open publication | open publication licen[sc]e(?: (?:v|version )?1 0)?
open-game | open game licen | open game licen[sc]e(?: (?:v|version )?1 0a?)?
confluent | confluent community | confluent community licen[sc]e(?: agreement)?(?: version)?(?: 1 0)?
redis | redis source | redis source available licen[sc]e(?: agreement)?(?: 2 0)?
timescale | timescale licen | timescale licen[sc]e(?: agreement)?
fsl-1.1 | functional source | functional source licen[sc]e(?: version)?(?: 1 [01])?
parity | parity public | parity public licen[sc]e(?: [67] 0 0)?
prosperity | prosperity public | prosperity public licen[sc]e(?: [23] 0 0)?
hippocratic | hippocratic | hippocratic licen[sc]e(?: version)?(?: [123] [01])?
anti-996 | anti 996 | anti 996 licen[sc]e(?: version)?(?: 1 0)?
etalab-2 | licence ouverte | licence ouverte(?: open licence)?(?: (?:v|version )?[12] 0)?
dl-de-by-2 | datenlizenz | datenlizenz deutschland namensnennung(?: version)?(?: 2 0)?
dl-de-zero-2 | datenlizenz | datenlizenz deutschland zero(?: version)?(?: 2 0)?
bigcode-openrail | bigcode | bigcode open ?rail m(?: v1)?(?: licen[sc]e)?(?: agreement)?
qwen | qwen | qwen (?:research )?licen[sc]e(?: agreement)?
qwen | tongyi | tongyi qianwen (?:research )?licen[sc]e(?: agreement)?
deepseek | deepseek licen | deepseek licen[sc]e(?: agreement)?
falcon | falcon | falcon (?:180b )?(?:tii|llm) licen[sc]e(?: version)?(?: [12] 0)?
stability | stability ai | stability ai (?:non commercial research )?community licen[sc]e(?: agreement)?
mistral-research | mistral ai | mistral ai (?:non production|research) licen[sc]e
nvidia-open-model | nvidia open | nvidia open model licen[sc]e(?: agreement)?
research-only | research | for (?:academic|non commercial) research (?:use|purposes) only
evaluation-only | evaluation | for evaluation (?:use|purposes) only
public-domain | public domain | (?:released |placed |dedicated )?(?:in|into|to) the public domain
public-domain | creativecommons org publicdomain | creativecommons org publicdomain mark 1 0
public-domain | public domain | this (?:work|file|software|code|program) (?:is|has been) (?:released |placed |dedicated )?(?:in|into|to) the public domain
source-available | source available | source available licen[sc]e
shareware | shareware | (?:this (?:software|program) is )?shareware
freeware | freeware | (?:this (?:software|program) is )?freeware
non-commercial | commercial use | (?:not for|no|for non) commercial use(?: only)?
non-commercial | personal use | (?:for )?personal use only
non-commercial | private use | (?:for )?private use only
non-commercial | non commercial | for non commercial (?:use|purposes)(?: only)?
non-commercial | noncommercial | for noncommercial (?:use|purposes)(?: only)?
no-redistribution | redistribut | (?:may not be|do not) redistributed?
proprietary | proprietary | proprietary and confidential
proprietary | unauthorized copying | unauthorized copying of this file (?:via any medium )?is strictly prohibited
proprietary | confidential and proprietary | confidential and proprietary
proprietary | trade secrets | contains (?:confidential information and )?trade secrets of
all-rights-reserved | rights reserved | all rights reserved
all-rights-reserved | alle rechte | alle rechte vorbehalten
all-rights-reserved | tous droits | tous droits r[eé]serv[eé]s
all-rights-reserved | todos los derechos | todos los derechos reservados
all-rights-reserved | reproduced | no part of this (?:publication|book|work|document) may be reproduced
eula | end user | end user licen[sc]e agreement
copyleft | copyleft | (?:under a )?copyleft licen[sc]e
""".strip()
