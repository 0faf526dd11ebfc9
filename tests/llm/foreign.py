"""Synthetic text samples in languages that do not appear in any test corpus."""

FOREIGN_PROSE = [
    "Pohjoisessa sataa usein, mutta ihmiset eivät välitä siitä. Aamulla he lähtevät töihin ja"
    " illalla palaavat kotiin syömään. Lapset leikkivät pihalla, kunnes tulee pimeä. Talvella järvi"
    " jäätyy ja sen yli voi hiihtää naapurikylään, jossa on pieni kauppa ja vanha kirkko. Kesällä"
    " aurinko ei laske lainkaan, ja silloin kalastajat viettävät koko yön veneissään.",
    "Di daerah utara hujan sering turun, tetapi orang tidak peduli. Pada pagi hari mereka berangkat"
    " bekerja dan pada malam hari pulang ke rumah untuk makan bersama keluarga. Anak bermain di"
    " halaman sampai hari menjadi gelap. Ketika musim kemarau tiba, sungai menjadi dangkal sehingga"
    " para petani dapat menyeberang menuju desa tetangga untuk menjual hasil panen mereka.",
    "Na północy często pada deszcz, ale ludzie się tym nie przejmują. Rano wychodzą do pracy, a"
    " wieczorem wracają do domu na kolację. Dzieci bawią się na podwórku, dopóki nie zrobi się"
    " ciemno. Zimą jezioro zamarza i można przejść do sąsiedniej wsi, gdzie stoi stary kościół.",
]
