import subprocess
import sys

MEASURE = """
import pyarrow as pa
from shoplens.llm.words import NON_SPACE, split_words, text_blocks

def held():
    with open("/proc/self/statm") as file:
        pages = file.read().split()
    return (int(pages[1]) - int(pages[2])) * 4096 >> 20

def go_over(texts):
    sizes = [len(split_words(data, offsets, NON_SPACE).hash) for data, offsets in text_blocks(texts)]
    return sum(sizes)

one = pa.array(["some words of a text " * 50] * 100)
go_over(one)
before = held()
# Small pieces, as they come from Spark, which the allocator would keep for later ones.
pieces = [pa.array(["some words of a text " * 50] * 20) for _ in range(4000)]
pieces.clear()
go_over(one)
print(held() - before)
"""


def test_memory_of_earlier_texts_is_released():
    run = subprocess.run([sys.executable, "-c", MEASURE], capture_output=True, text=True, check=True)
    assert int(run.stdout) < 20
