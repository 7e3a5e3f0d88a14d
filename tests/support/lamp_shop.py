"""Minimal HTML pages that the load accepts as valid, for a synthetic lamp shop."""


def listing(item_numbers, next_url=None):
    entries = "".join(
        f"<li class=gbGoodsItem><a href=/pp_{n}.html></a></li>" for n in item_numbers
    )
    pagination = (
        f"<div class=cateMain_pages><a class=pageNext href={next_url}></a></div>"
        if next_url
        else ""
    )
    sort_options = "<p class=js-SortItemBox><a class=js-orderItem href=/new>New</a></p>"
    return f"{sort_options}<ul class=js_seachResultList>{entries}</ul>{pagination}"


def product(item_number):
    return f"""<link rel=canonical href=/pp_{item_number}.html>
        <a class=cGoodsCrumb_itemLink itemprop=item href="/c_1/"><span>Lamps</span></a>
        <div class=goodsIntro_infoWrap><h1 class=goodsIntro_title>Lamp {item_number}</h1>
        <span class=goodsIntro_price>{item_number} zł</span>"""


def review(item_number, page_no):
    return f"""<link rel=canonical href=/pp_{item_number}.html>
        <div id=js-reviewWrap><li class=goodsReviews_item data-review-id={item_number}{page_no}>
        <strong class=goodsReviews_itemUserName>Sam</strong>
        <p class=goodsReviews_itemTime>May {9 - page_no},2024</p></li>
        <div class=goodsReviews_pageWrap><div class=gbPaging><a data-goto=next>"""
